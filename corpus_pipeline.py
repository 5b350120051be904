"""Turn a table of web documents into tokenized training data, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes
it as Parquet in the shared folder and gives it to the next stage. All stages but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, contamination, jobs, language, near_copies, surrogates
from fleetlens.session import new_folder
from fleetlens.sources.tables import read_table

#: Tells documents apart whose ids are null or equal.
DOCUMENT_KEY = ["doc_id", "text"]
#: So many letters and gaps of different words show how like its language a text is.
SAMPLE_LENGTH = 300
#: A text may be so many times as unlike its language as labelled texts usually are.
MAX_UNLIKENESS = 10.0


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; drop documents in no known language.

    A cosine grows with the number of different words, so repeated words are left out
    and the length is part of the measure: length * (1 / cosine ** 2 - 1) is about the
    same for short and long texts of a language. Its usual value comes from all parts
    of labelled documents that the prototypes were not learned from.
    """
    words = docs.withColumn("words", F.array_join(F.array_distinct(F.split("text", r"\s+")), " "))
    prototypes = language.learn_prototypes(words.where(~language.held_out()), "words")
    length, square = F.least(F.length("words"), F.lit(SAMPLE_LENGTH)), F.col("score") * F.col("score")

    parts = F.regexp_extract_all("words", F.lit(f"(?s).{{1,{SAMPLE_LENGTH}}}"), F.lit(0))
    samples = words.where(language.held_out()).select("lang", F.explode(parts).alias("words"))
    right = language.identify_language(samples, prototypes, "words").where("lang_pred = lang and score > 0")
    usual = right.groupBy("lang").agg(F.percentile_approx(length * (1 - square) / square, 0.5).alias("unlikeness")).collect()

    limit = F.lit(float("inf"))  # for a language without such documents
    for row in usual:
        limit = F.when(F.col("lang_pred") == row.lang, MAX_UNLIKENESS * row.unlikeness).otherwise(limit)
    found = language.identify_language(words, prototypes, "words").where("lang_pred != 'und' and score > 0")
    known = found.where(length * (1 - square) / square <= limit)
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; a null id is the largest.

    Rows equal in id and text are one document: they stay or go together.
    """
    docs = docs.withColumn("key", F.xxhash64(*DOCUMENT_KEY))
    groups = near_copies.group_near_copies(docs, "key").where("component_id is not null").select("key", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = groups.join(docs.select("key", "doc_id"), "key").groupBy("component_id").agg(first).select("first.key")
    return docs.join(groups.join(kept, "key", "left_anti"), "key", "left_anti").drop("key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = docs.withColumn("key", F.xxhash64(*DOCUMENT_KEY))
    leaks = contamination.find_leaks(docs, read_table(spark, folder, "benchmark"), "key").select(F.col("doc_id").alias("key")).distinct()
    return docs.join(leaks, "key", "left_anti").drop("key")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    replaced = surrogates.replace_personal_data(docs, jobs.surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids`` (packed unsigned 32-bit ids), ``n_tokens``, and the text as the ids decode to."""
    coded = bpe.encode_texts(docs, jobs.vocabulary())
    return coded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``; return the last one's stored result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
