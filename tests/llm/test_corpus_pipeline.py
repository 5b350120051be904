"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from fleetlens.llm import near_copies
from fleetlens.session import BATCH_BYTES
from fleetlens.sources.tables import read_table

#: The same sentences on human rights in languages that the documents are not written in.
UNKNOWN = [
    "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza e devono agire gli uni verso gli altri in spirito di fratellanza.",
    "Alle mensen worden vrij en gelijk in waardigheid en rechten geboren. Zij zijn begiftigd met verstand en geweten, en behoren zich jegens elkander in een geest van broederschap te gedragen.",
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
    "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。人人有资格享有本宣言所载的一切权利和自由,不分种族、肤色、性别、语言。",
]


def test_texts_in_unknown_languages_are_dropped(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    more = spark.createDataFrame([(10**9 + i, text, None, "test", len(text)) for i, text in enumerate(UNKNOWN)], docs.schema)
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, docs.union(more), "").select("doc_id", "lang").collect()}
    assert not [i for i in kept if i >= 10**9]
    known = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    assert len(kept) >= 0.995 * len(known) and sum(known[i] != lang for i, lang in kept.items()) <= 2


def test_whole_texts_show_what_is_usual_for_a_language(spark):
    """Documents that open in another language than they go on in still tell what their own is like."""
    rng = random.Random(4)
    text = lambda letters, words: " ".join("".join(rng.choices(letters, k=6)) for _ in range(words))  # made up for this test
    rows = [(i, "first", text("tuvwxyz", 50) + " " + text("abcdefg", 300)) for i in range(60)]
    rows += [(i, "second", text("tuvwxyz", 350)) for i in range(60, 120)]
    rows.append((120, None, text("hijklmnop", 180) + " " + text("abcdefg", 20)))
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_languages(spark, docs, "").collect()}
    assert kept == {i: lang for i, lang, _ in rows[:-1]}


def test_null_and_equal_ids_do_not_share_a_fate(spark, tmp_path):
    rng = random.Random(6)
    copied, leaked, *clean = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6))  # made up for this test
    rows = [(1, copied), (None, copied + " more"), (7, copied + " end"), (None, leaked), (7, leaked + " x"), (None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = lambda df: {(r.doc_id, r.text) for r in df.collect()}
    assert found(corpus_pipeline.drop_near_copies(spark, docs, "")) == {rows[0], *rows[4:]}
    assert found(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == {*rows[:3], *rows[5:]}


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_languages, corpus_pipeline.drop_near_copies, corpus_pipeline.replace_personal_data, corpus_pipeline.encode_tokens])
def test_long_texts_go_to_python_in_small_batches(spark, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    session = spark.newSession()
    few = session.createDataFrame([(1, "en", "some words of a text", 20)], "doc_id long, lang string, text string, n_chars long")
    stage(session, few, "")
    long_texts = session.range(0, 3000, 1, 1).selectExpr("repeat(cast(id % 10 as string), 10000) as text")
    found = [r.size for r in long_texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000


def test_a_batch_size_of_the_session_is_kept(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES, "1m")
    near_copies.group_near_copies(session.createDataFrame([(1, "some words of a text")], "doc_id long, text string"))
    assert session.conf.get(BATCH_BYTES) == "1m"
