"""Text operators against plain versions of the same task, on small rows with odd cases.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import blocks, bpe, contamination, jobs, language, near_copies, rules, substrings, surrogates, warc, wavelet
from fleetlens.llm.words import text_chunks
from fleetlens.session import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "One", "it's I'LL 12³ é É ΣΑΣ İx \x1c <|endoftext|>a<|end", "a" * 500, "the cat  sat", "!!??" * 40]


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Random texts with exact copies, near copies and shared passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(400)]
    sentence = lambda k: " ".join(rng.choices(words, k=k))
    passage = sentence(60)
    texts: list[str | None] = [*ODD, *ODD[3:5]]
    for i in range(n):
        text = sentence(rng.choice([3, 5, 20, 80, 300]))
        if i % 4 == 1:
            text = (texts[-1] or "x") + rng.choice(["", " more", "\n" + words[0]])
        elif i % 4 == 2:
            text += "\n" + passage + "\n" + sentence(5)
        texts.append(text)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(made_up_texts(1, 80)))
    random.Random(2).shuffle(rows)
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in rows], "doc_id long, text string, places string, score double").repartition(5)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.vocabulary())


def test_ids_and_decoded_text_equal_the_library(docs, texts, library):
    for r in bpe.encode_texts(docs, jobs.vocabulary()).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, texts, library):
    folder = new_folder(spark, "test-tokens")
    wavelet.write_shards(docs, folder, jobs.vocabulary(), end_id=2, shard_tokens=500)
    rows = {r.doc_id: r for r in wavelet.read_shards(spark, folder).collect()}
    start = 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 2]
        assert rows[i].start == start and np.frombuffer(rows[i].token_ids, "<u4").tolist() == ids
        start += len(ids)


def test_wavelet_matrix_reads_counts_and_locates():
    rng = np.random.default_rng(1)
    for n in (0, 1, 64, 511, 512, 3000):
        values = rng.integers(0, 300, n).astype(np.uint16)
        matrix = wavelet.WaveletMatrix.build(values, 9)
        assert (matrix.values() == values).all() and (matrix.access(np.arange(n)) == values).all()
        for token in (0, 7, 299, 511, 600):
            assert matrix.locate(token).tolist() == np.flatnonzero(values == token).tolist()
            assert matrix.count(token, n // 3, n) == (values[n // 3 :] == token).sum()


def test_near_copy_groups_equal_all_pairs(docs, texts):
    low = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(text.translate(low))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.group_near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 10


def test_a_text_with_many_near_copies_is_compared_in_several_places(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))  # made up for this test
    stem = " ".join(word() for _ in range(60))
    rows = [(i, f"{stem} {word()}" if i < 40 else " ".join(word() for _ in range(60))) for i in range(50)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    texts = docs.toDF("id", "text")
    node = {i: near_copies.node_of(next(near_copies.shingle_sets(*next(text_chunks(pa.array([text])))[2:], near_copies.Powers()))) for i, text in rows}
    known = spark.createDataFrame([(i, node[i]) for i, _ in rows], "id long, node long")
    pairs = spark.createDataFrame([(node[i], node[0]) for i in range(1, 50)], "a long, b long")
    found = near_copies.verified(pairs, texts, known)
    assert sorted(map(tuple, found.collect())) == sorted((node[i], node[0]) for i in range(1, 40))
    assert {r.component_id for r in near_copies.group_near_copies(docs).collect()} == {0, *range(40, 50)}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "efghijklmn", "cc": "абвгдежз"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(60) for lang in letters]
    df = spark.createDataFrame([*rows, (99, None, "aa"), (98, "12 !?", None)], "doc_id long, text string, lang string")
    prototypes = language.learn_prototypes(df.where("doc_id < 40"))
    got = language.identify_language(df.where("doc_id >= 40"), prototypes).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 98 else "und") and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.identify_language(df, {}).collect()} == {"und"}


def test_profiles_need_little_memory():
    rng = random.Random(8)
    column = pa.array(["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=2000)) for _ in range(1500)])  # made up for this test
    profile = language.Profiler()
    tracemalloc.start()
    for _, _, data, offsets in text_chunks(column):
        profile(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_leaks_tolerate_replaced_words(spark):
    rng = random.Random(4)
    words = ["w" + str(i) for i in range(500)]
    item, other = rng.choices(words, k=30), rng.choices(words, k=30)
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    noise = lambda: rng.choices(words, k=100)
    rows = [(1, " ".join(noise() + item + noise())), (2, ", ".join(noise() + changed).upper()), (3, " ".join(noise())), (4, None), (5, ""), (6, " ".join(item[:8] + noise()))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (None, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert set(got) == {(1, 7), (2, 7)}
    assert (got[1, 7].matched, got[1, 7].length, got[1, 7].first_word) == (30, 30, 100)


PAGE = """<html><head><title>t</title><script>var x = "</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
<article><h1>Head &amp; line {0}</h1><p>First   <b>part</b> of the text number {0}, long enough to read.<br>More.</p><p>Second part, also with quite some words in it.</p></article>
<div class="comments"><p>A reader wrote this remark number {0} below the article.</p></div><footer>&copy; someone</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(i, PAGE.format(i), "old") for i in range(60)] + [(90, None, None), (91, "", None), (92, "<!-- open", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in blocks.extract_main_text(pages, blocks.learn_labeller(pages)).collect()}
    want = "Head & line {0}\nFirst part of the text number {0}, long enough to read. More.\nSecond part, also with quite some words in it."
    assert got == {i: want.format(i) for i in range(60)} | {90: "", 91: "", 92: ""}


def test_quotes_and_unclosed_tags_lose_no_text():
    texts = lambda html: [b.text for b in blocks.page_blocks(html)]
    assert texts("<p title=it's>Text one.</p><p>Can't stop</p>") == ["Text one.", "Can't stop"]
    assert texts("<p title='a > b' class = \"x>y\">In</p><p it's>Out</p>") == ["In", "Out"]
    assert texts("<p>if a <b and more") == ["if a <b and more"]
    assert texts('<p title="open>Text</p>') == ["Text"]
    start = time.perf_counter()
    for part in ("<a ", "<!", "<a x='", "<div>t", "</b>", "<p><i>"):
        blocks.page_blocks(part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 60


def test_a_page_of_many_blocks_needs_little_memory():
    page = blocks.page_blocks("<p>one two" * 20_000)
    tracemalloc.start()
    (main,) = blocks.BlockLabeller()([page])
    assert len(main) == 20_000 and tracemalloc.get_traced_memory()[1] < 30_000_000
    tracemalloc.stop()


def test_long_and_repeated_pages_train_the_labeller(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(blocks, "training_pages", lambda pages: seen.append(len(pages)) or [])
    monkeypatch.setattr(blocks.BlockLabeller, "fit", lambda self, pages: None)
    long = [(PAGE.format(i) + " " * 50_000,) for i in range(9)]
    blocks.learn_labeller(spark.createDataFrame(long + long[:1] * 30, "html string"), max_pages=5)
    blocks.learn_labeller(spark.createDataFrame(long + long[:1] * 30, "html string"), max_pages=50)
    assert seen == [5, 9]


def test_all_words_of_a_block_count():
    one, other = (blocks.inputs([[blocks.Block("same " * 60 + end, frozenset({"p"}), 0)]])[0] for end in ("apple", "grape"))
    assert (one != other).any()


def test_surrogates_keep_type_and_identity(spark):
    person = "Dr. Anna Berger, a.berger@mail.example.com, +1 (212) 555-0123, 10.1.2.3, card 4111 1111 1111 1111."
    rows = [(1, f"{person} Again: A.Berger@mail.example.com"), (2, "Nothing here: v1.2, 2024-01-02."), (3, None), (4, f"x {person}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(df, "key").collect()}
    assert got[2].text == rows[1][1] and got[3].text is None and got[3].n_entities == 0
    for part in ("Anna", "Berger", "berger", "555-0123", "10.1.2.3", "4111 1111 1111 1111"):
        assert part not in got[1].text
    assert got[4].text == "x " + got[1].text[: len(got[4].text) - 2]  # the same person everywhere
    card = re.search(r"card ([\d ]+)\.", got[1].text)[1]
    assert surrogates.check_digit(card[:-1]) == int(card[-1])
    given = re.search(r"Dr\. (\w+)", got[1].text)[1]
    assert given in surrogates.GIVEN_NAMES["latin", "female"]
    assert surrogates.surrogate_collisions(df, "key").count() == 0


@pytest.mark.parametrize(
    "text, names",
    [
        ("We met John Smith. Later Smith left, and John's car with him.", "John Smith"),
        ("Anna Berger came. Berger sang; Anna danced to Bergers song, said BERGER and AnnA.", "Anna Berger BERGER AnnA"),
        ("Maria Garcia Lopez and Carlos de la Cruz-Ortega wrote. Lopez and Ortega agree.", "Maria Garcia Lopez Carlos Cruz Ortega"),
        ("My name is Xanthe Quill. Quill is rare.", "Xanthe Quill"),
        ("Ask Zebulon Marsh (z.marsh@mail.example.com). Marsh knows.", "Zebulon Marsh"),
        ("Yesterday Dr. Marsh met Prof. J. Quill.", "Marsh Quill"),
        ("The Board met. Paul Marsh Chairs The Board, and he chairs it well.", "Paul Marsh"),
    ],
)
def test_every_mention_of_a_name_gets_its_surrogate(text, names):
    """All persons are made up for this test."""
    replacer = surrogates.Replacer(b"key")
    got, want = re.sub(r"\S+@\S+", "", replacer(text)[0]), re.sub(r"\S+@\S+", "", text)
    for name in names.split():
        new = replacer.surrogate("given name" if name.lower() in surrogates.SCRIPT_NAMES else "family name", name)
        want = re.sub(rf"\b{name}(?=s?\b)", f"<{new}>", want)
    assert got == re.sub("[<>]", "", want)


def test_one_secret_in_two_spellings_is_one_entity():
    """The secret is made up for this test."""
    secret = "aB3dE6f7A1b2C3d4e5F6a7B8c9D0e1F2"
    replacer = surrogates.Replacer(b"key")
    new = replacer(f"token={secret} token={secret.lower()} token={secret.upper()}, hosts 10.1.2.3 and 10.1.2.4")[0]
    found = re.findall(r"token=(\w+)", new)
    assert len({f.lower() for f in found}) == 1 and secret.lower() not in new.lower()


def test_a_taken_surrogate_is_drawn_again(monkeypatch):
    replacer = surrogates.Replacer(b"key")
    monkeypatch.setattr(replacer, "surrogate", lambda kind, text: {"10.1.2.3": "9.9.9.9", "10.1.2.4": "9.9.9.9"}.get(text, "8.8.8.8"))
    assert replacer("10.1.2.3 10.1.2.4 10.1.2.3")[0] == "9.9.9.9 8.8.8.8 9.9.9.9"


def test_given_names_are_listed_once():
    names = [n.lower() for group in surrogates.GIVEN_NAMES.values() for n in group]
    assert len(names) == len(set(names))


def test_permutation_has_no_collisions_or_fixed_points():
    replacer = surrogates.Replacer(b"k")
    seen = {(a, b, c): tuple(replacer.shuffle([a, b, c], [10, 5, 4], "t")) for a in range(10) for b in range(5) for c in range(4)}
    assert len(set(seen.values())) == 200 and all(k != v for k, v in seen.items())


def test_archives_round_trip_with_segments(spark):
    big = "é" * 5000
    rows = [(3, "http://a\nb", "same"), (1, None, "same"), (2, "u", big), (4, "u", None), (5, "u", ""), (6, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, new_folder(spark, "test-archives"), segment_bytes=1000, archive_bytes=3000)
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        origin = first.setdefault(payload, i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), digest)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if origin == i else ("revisit", origin))
        assert bytes(got[i].payload) == (payload if origin == i else b"")
    assert archives.count() > 1
    assert warc.read_archives(archives).select(F.spark_partition_id()).distinct().count() > 1


def test_words_are_encoded_together_like_alone(library):
    words = [w.encode() for t in made_up_texts(6, 30) if t for w in t.split()] + [b"a", b"a,", b"b,.;", b"...", "İx.".encode(), "İ.".encode(), "x́!".encode(), b"It's", "É".encode(), b"<|endoftext|>", b"x<|endoftext|>y"]
    encoder = wavelet.LibraryWords(library.to_str())
    encoder.together = 7
    ids, lengths = encoder(words)
    assert [p.tolist() for p in np.split(ids, np.cumsum(lengths)[:-1])] == [library.encode(w.decode(), add_special_tokens=False).ids for w in words]


def test_known_words_are_looked_up_together():
    """Short words seen before take no step of their own; words that differ in length or end only are told apart."""
    class Unused(dict):
        def __getitem__(self, word):
            raise AssertionError(word)

    words = ["a", "a\0", "abcdefgh", "abcdefgh\0", "abcdefghi", "abcdefghijklmno", "abcdefghijklmnp", "é"]
    encoder = bpe.TextEncoder(lambda new: (np.arange(len(new)), np.ones(len(new), np.int64)))
    [(_, _, data, offsets)] = text_chunks(pa.array([" ".join(words), None, " \n" + words[2] + "  "]))
    first = [x.tolist() for x in encoder(data, offsets)]
    assert first == [[*range(len(words)), 2], [0, len(words), len(words), len(words) + 1]]
    encoder.numbers = Unused(encoder.numbers)
    assert [x.tolist() for x in encoder(data, offsets)] == first


def test_simpler_words_have_the_same_ids(library):
    """Capitals, marks and accents in random order, with and without special tokens."""
    encoder = wavelet.LibraryWords(library.to_str())
    assert encoder.folds and encoder.parts
    signs, draw = [*"abHEKT'’.,;<>|=-_ \n019éÉßσΣİ中", "\u0331", "\u0301", "\u0338", "'s", "'RE", "\x85"], random.Random(3)
    for special in ([], ["<|endoftext|>", "<|EndOfText|>"]):
        texts = ["", *("".join(draw.choices(signs + special, k=draw.randrange(25))) for _ in range(3000))]
        for _, _, data, offsets in text_chunks(pa.array(texts)):
            ids, ends = bpe.TextEncoder(encoder)(*encoder.simplify(data, offsets))
            assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_repeated_passages_equal_plain_version(docs, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    owner = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            owner.setdefault(tuple(words[i][k : k + 50]), i)
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    total = 0
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 49):
            if owner[tuple(w[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        total += len(gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert total > 1000


def test_rows_with_equal_ids_keep_their_own_words(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words[:60])), (5, " ".join(["x", *words])), (5, "short"), (5, " ".join(f"v{i}" for i in range(201))), (None, " ".join(words[10:60])), (None, "other"), (5, "short")]
    got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, 60, 0, rows[0][1]), (5, 201, 60, " ".join(["x", *words[60:]])), (5, 1, 0, "short"), (5, 201, 0, rows[3][1]), (None, 50, 50, ""), (None, 1, 0, "other"), (5, 1, 0, "short")]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_text_counts_equal_plain_version(docs, texts):
    for r in rules.text_counts(docs).collect():
        text = texts[r.doc_id]
        words, lines = WORD.findall(text), text.split("\n")
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        again = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (again, len(repeated))


def test_rules_are_learned_from_labels_and_spare_good_texts(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    good = lambda: " ".join(word() for _ in range(40))
    rows = [(i, good() if i % 3 else good().replace(" ", "### ")) for i in range(300)] + [(900, None), (901, "few words")]
    counts = rules.text_counts(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in rules.apply_quality_rules(counts, labels).collect()}
    assert all(got[i].kept == (i % 3 > 0) for i in range(300))
    assert got[900].base_failed and not got[901].kept
    unlabelled = rules.apply_quality_rules(counts, labels.limit(0)).where("not base_failed and not kept")
    assert unlabelled.count() == 0


def test_empty_tables_give_empty_results(spark, docs):
    none, no_pages = docs.limit(0), spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_folder(spark, "test-empty")
    wavelet.write_shards(none, folder, jobs.vocabulary(), end_id=2)
    results = [
        wavelet.read_shards(spark, folder),
        bpe.encode_texts(none, jobs.vocabulary()),
        near_copies.group_near_copies(none),
        language.identify_language(none, language.learn_prototypes(none.withColumn("lang", F.lit("x")))),
        contamination.find_leaks(none, none.selectExpr("doc_id as item_id", "text")),
        blocks.extract_main_text(no_pages, blocks.BlockLabeller()),
        surrogates.replace_personal_data(none, "key"),
        warc.read_archives(warc.write_archives(no_pages, new_folder(spark, "test-empty-archives"))),
        substrings.remove_repeats(none),
        rules.text_counts(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_checksums_of_stored_tokens(spark, sf0001, library):
    rows = jobs.token_files(spark, sf0001).orderBy("doc_id").limit(5).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    for r in rows:
        ids = [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
