"""Jobs that apply the text operators to a folder of tables, each ``name(spark, folder)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import blocks, bpe, contamination, exact_copies, language, manifest, near_copies, rules, substrings, surrogates, warc, wavelet, whitening
from fleetlens.session import new_folder, reliable_checkpoint
from fleetlens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"


def vocabulary() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of all documents in wavelet-matrix shards and read them back.

    One row per document: its place in the token stream, length and checksum.
    """
    files = new_folder(spark, "token-files")
    wavelet.write_shards(read_table(spark, folder, "documents"), files, vocabulary(), end_id=2)
    stored = wavelet.read_shards(spark, files)
    return stored.select("doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the ranked pairs of the vocabulary and decode it again.

    One row per document: number of ids and digests of the ids and the decoded text.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, vocabulary())
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, repeated payloads as revisits, and read the archives back."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), new_folder(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from prototypes of three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", language.held_out())
    prototypes = language.learn_prototypes(docs.where(~F.col("held_out")))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), prototypes).drop("text")


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Take out of every document the passages of 50 words or more that an earlier one holds."""
    kept = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the base limits and the learned rules keep it."""
    counts = reliable_checkpoint(rules.text_counts(read_table(spark, folder, "documents")))
    judged = rules.apply_quality_rules(counts, read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def private_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the session's setting ``fleetlens.surrogate.key``; a fixed key without it."""
    return spark.conf.get("fleetlens.surrogate.key", "fleetlens")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the best matching stretch."""
    return contamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without menus, adverts, comments and other side parts."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = blocks.extract_main_text(pages, blocks.learn_labeller(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    return near_copies.group_near_copies(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """All embeddings on the axes of greatest variance, with mean 0 and variance 1 on each.

    Entries are rounded down to 1/1024. One row per vector and axis, with the share of
    all variance that the axis explains and a check of the whole result.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, components=components, scale=1024, offset=100_000)
    error = whitening.identity_error(vectors, model) if model else 0.0
    shares = (model.variances / model.total_variance).tolist() if model and model.total_variance else []
    each = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(shares).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, white space apart, and which of each group stays."""
    return exact_copies.group_exact_copies(read_table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest all documents into one root, and test every document's proof against it.

    To show that the proofs notice changes, about a fifth of the documents are tested with
    their capital letters made small.
    """
    docs = read_table(spark, folder, "documents")
    parts = [manifest.field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.digest(*parts, manifest.field(small)))
    leaves = docs.select("doc_id", "source", manifest.digest(*parts, manifest.field(F.col("text"))).alias("digest"), changed.alias("changed"))
    tree = manifest.build_manifest(leaves, "source", ["doc_id"])
    proven = manifest.prove(tree, "source").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(tree.root).cast("string").alias("root"),
        manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
