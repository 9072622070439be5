"""Corpus operators against brute force, round trips and made-up rows with odd values."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folio.llm import (byte_pairs, decontamination, exact_duplicates, hidden_markov, licences, near_duplicates,
                       page_text, sequence_files, toxicity)
from folio.llm.words import shingle_hashes, word_hashes

WORDS = [f"w{i}" for i in range(400)]


def prose(pick, n):
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, NULLs, an empty, a blank and a very long text, a repeated row."""
    pick = random.Random(5)
    texts = [prose(pick, 80) for _ in range(12)]
    for base in texts[:4]:
        for _ in range(4):
            words = base.split()
            words[pick.randrange(80)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0], texts[5], None, "", " \n ", prose(pick, 20_000), "one two"]
    return [*enumerate(texts), (0, texts[0]), (None, texts[1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return (spark.createDataFrame(rows, "doc_id long, text string")
            .withColumn("id", F.lit("x")).withColumn("component", F.lit(1)).withColumn("hash", F.lit(None).cast("int")))


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_duplicates_equal_brute_force(docs, rows, nothing):
    sets = []
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets.append((doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both, either = len(sets[a][1] & sets[b][1]), len(sets[a][1] | sets[b][1])
            if either and 100 * both >= 75 * either:
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    expected = set()
    for i, (doc_id, own) in enumerate(sets):
        ids = [s[0] for j, s in enumerate(sets) if root[j] == root[i] and s[0] is not None]
        expected.add((doc_id, len(own), min(ids, default=None)))
    got = near_duplicates.near_duplicate_components(docs)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(rows)
    assert near_duplicates.near_duplicate_components(nothing).count() == 0


def test_exact_duplicates_keep_the_largest_id(docs, rows, nothing):
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    expected = {}
    for doc_id, text in rows:
        expected[text or ""] = max(expected.get(text or "", -1), -1 if doc_id is None else doc_id)
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == sorted(expected.items())
    assert exact_duplicates.drop_exact_duplicates(nothing).count() == 0


def test_small_tables_overflow_to_further_levels(docs):
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    fields = ["sha256", "keep", "copies", "ties"]
    large = exact_duplicates.duplicate_texts(texts).select(fields).collect()
    small = exact_duplicates.duplicate_texts(texts, table_bytes=600).select(fields).collect()
    assert sorted(large) == sorted(small) and len(large) > 2


def test_leaks_are_found_despite_replaced_words(spark, nothing):
    pick = random.Random(1)
    item, other = prose(pick, 40).split(), prose(pick, 40)
    changed = [*item]
    changed[9], changed[20], changed[31] = "x", "y", "z"
    docs = spark.createDataFrame(
        [(1, prose(pick, 50) + " " + " ".join(changed).upper() + "."), (2, prose(pick, 300)), (3, None), (4, ""),
         (5, " ".join(item[:6])), (None, " ".join(item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, other), (9, None), (10, "too short")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start_word, r.matched_words)
             for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert found == {(1, 7, 50, 37), (None, 7, 0, 40)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.leaked_passages(nothing, benchmark).count() == 0


def test_byte_pairs_equal_repeated_merging_and_decode_back():
    known = byte_pairs._codec(byte_pairs.read_ranks())
    pick = random.Random(3)
    signs = "ab the ing\n \t1234ñß中文🎉'll!?.,TIONtion\x00"
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(50))) for _ in range(500)] + ["a" * 3000, ""]
    for text, raw in zip(texts, byte_pairs.ids_of(texts, known)):
        pieces = byte_pairs.regex.findall(byte_pairs.SPLIT, text)
        if len(text) < 1000:
            assert np.frombuffer(raw, "<u4").tolist() == [
                i for piece in pieces for i in known.transducer.merged(piece.encode())]
        assert byte_pairs.decoded_text(np.frombuffer(raw, "<u4"), known.transducer.tokens, window=2) == text


def test_token_columns_round_trip(docs, rows):
    ids = byte_pairs.encode_texts(docs)
    assert sorted(r.decoded for r in byte_pairs.decode_ids(ids).collect()) == sorted(t or "" for _, t in rows)


def test_sequence_files_hold_every_document(spark, docs, rows, nothing, tmp_path):
    from tokenizers import Tokenizer

    files = sequence_files.write_sequences(docs.select("doc_id", "text"), str(tmp_path / "out"), length=64)
    got = [tuple(r) for r in sequence_files.read_documents(files).collect()]
    tokenizer = Tokenizer.from_str(sequence_files.read_tokenizer())
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == expected
    sequences = sequence_files.Sequences(files.first()["path"].removeprefix("file://"))
    tokens, mask = sequences[len(sequences) - 1]
    assert len(tokens) == len(mask) == 64 and mask[0]
    empty = sequence_files.write_sequences(nothing.select("doc_id", "text"), str(tmp_path / "none"))
    assert sequence_files.read_documents(empty).count() == 0


def test_forward_recursion_sums_over_all_paths():
    pick = np.random.default_rng(0)
    start, move, emit = pick.random(2), pick.random((2, 2)), pick.random((3, 2))
    start, move, emit = start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)
    texts = [np.array([0, 2, 1], "<u2"), np.array([1], "<u2"), pick.integers(0, 3, 700).astype("<u2")]
    got = hidden_markov.Chains(texts).forward((start, move, emit))[0]
    for text, value in zip(texts, got):
        state, total = start, 0.0
        for symbol in text:
            state = (state @ move) * emit[symbol]
            total += np.log(state.sum())
            state = state / state.sum()
        assert value == pytest.approx(total)


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    pick = random.Random(4)
    topics = [WORDS[:60], WORDS[60:120]]
    texts = [(i, " ".join(pick.choice(topics[i % 2]) for _ in range(80)), i % 5 == 0) for i in range(200)]
    docs = spark.createDataFrame([*texts, (900, None, False), (901, "", True)], "id long, text string, held_out boolean")
    got = hidden_markov.score_documents(docs, passes=2).toPandas()
    held = got[got.held_out]
    assert len(got) == 202 and held.score.sum() > held.base_score.sum() + 200
    assert set(got[got.id >= 900].n_tokens) == {1}


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(6)
    bad = ["nastyone", "nastytwo", "grim", "vile"]  # made-up insults

    def text(toxic):
        words = prose(pick, 40).split()
        for _ in range(3 if toxic else 0):
            words[pick.randrange(40)] = pick.choice(bad)
        return " ".join(words)

    known = [(i, text(i % 6 == 0), int(i % 6 == 0)) for i in range(400)]
    model = toxicity.fit([t for i, t, y in known[:300] if y], [t for i, t, y in known[:300] if not y])
    docs = spark.createDataFrame([*known[300:], (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(docs, model).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in got) >= len(got) - 1
    for row in got:
        assert all(row.text[s.start:s.end] in bad for s in row.toxic_spans)


def test_licences(spark):
    model = licences.fit(["some plain words of prose", "another line about the weather"])
    docs = spark.createDataFrame(
        [(1, "Text here.\nReleased under the MIT License. More text."), (2, "no notice at all"), (3, None), (4, ""),
         (5, "licensed under the GNU General Public License, version 3.")], "doc_id long, text string")
    assert {(r.doc_id, r.line, r.family) for r in licences.scan_licences(docs, model).collect()} == {
        (1, 1, "mit"), (5, 0, "gpl-3.0")}


def test_standard_licence_notices(spark):
    model = licences.fit(["some plain words of prose", "another line about the weather"])
    terms = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
             "as published by{}the Free Software Foundation, either version {} of the License, or any later version.")
    notices = {"gpl-3.0": terms.format("General Public License", " ", 3), "gpl-2.0": terms.format(
        "General Public License", "\n", 2), "lgpl": terms.format("Lesser General Public License", " ", 3),
        "agpl": terms.format("Affero General Public License", " ", 3), "mit": "MIT License",
        "apache-2.0": "Apache License\nVersion 2.0, January 2004", "bsd": "This code is available under the BSD license."}
    docs = spark.createDataFrame([*notices.items(), ("none", "The weather is fine.")], "doc_id string, text string")
    found = {r.doc_id: r.family for r in licences.scan_licences(docs, model).where("line = 0").collect()}
    assert found == {family: family for family in notices}


def test_main_text_of_odd_pages(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div>"
            "<article><h1>Head &amp; more</h1><p>one<br>two<p>three <b>bold</b></article>"
            "<section id=comments>reader</section><footer>end</footer><script>var a='</p>';</script></body></html>")
    plain = "<body><div class=top>Site name</div><div>{}</div><div class=sidebar>x</div></body>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, ""), (4, None, "<p>" * 5000)]
    rows += [(10 + i, f"http://b.example/{i}", plain.format(f"story {i}")) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_main_text(pages).collect()}
    assert got == {1: "Head & more\none two\nthree bold", 2: "", 3: "", 4: "",
                   **{10 + i: f"story {i}" for i in range(5)}}


def test_word_hashes_follow_words():
    texts = ["A b\ta", None, "", "b  A\nß", "x" * 1_200_000 + " a"]
    words, bounds = word_hashes(pa.array(texts))
    assert np.diff(bounds).tolist() == [3, 0, 0, 3, 2]
    assert words[0] == words[2] == words[4] == words[7] and words[1] == words[3] and len(set(words.tolist())) == 4
    assert np.diff(shingle_hashes(words, bounds, 2)[1]).tolist() == [2, 0, 0, 2, 1]
