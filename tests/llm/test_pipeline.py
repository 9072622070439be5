"""Stages of the corpus pipeline on small made-up documents."""

import base64
import os
import random

import numpy as np
import tiktoken

import corpus_pipeline
from folio.llm import byte_pairs


def test_toxic_documents_go_and_others_keep_their_columns(spark, tmp_path):
    pick = random.Random(6)
    bad = ["nastyone", "nastytwo", "grim", "vile"]  # made-up insults
    rows = []
    for i in range(400):
        words = [f"w{pick.randrange(400)}" for _ in range(40)]
        if i % 6 == 0:
            for _ in range(4):
                words[pick.randrange(40)] = pick.choice(bad)
        rows.append((i, " ".join(words), f"own {i}"))
    rows += [(None, "w1 w2", "no id"), (900, None, "no text"), (901, "", "empty"), (901, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        (r for r in rows if r[0] is None or r[0] >= 900 or r[0] % 6), key=str)


def test_documents_are_tokenized_as_by_tiktoken(spark):
    lines = byte_pairs.read_ranks().splitlines()
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
    known = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["It's 12 o'clock.\n\n  Tea?", "中文 🎉 ñß", "", None, "word " * 5000, "\x00\t end "]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in corpus_pipeline.tokenize(spark, docs, os.devnull).collect()}
    for i, text in enumerate(texts):
        ids = known.encode_ordinary(text or "")
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids
        assert (got[i].n_tokens, got[i].text) == (len(ids), text or "")
