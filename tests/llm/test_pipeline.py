"""The corpus pipeline's stages on documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, repeats int"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1) for i, t in enumerate(texts)], SCHEMA)


def test_repeated_passages_of_over_fifty_words_go(spark):
    random.seed(3)
    word = lambda: "".join(random.choices("abcdefghij", k=random.randint(3, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(n) for n in (51, 60, 120)]
    short = prose(20)
    own = [prose(80) for _ in range(9)]
    texts = [f"{own[i]} {passages[i % 3]} {own[i][::-1]}" for i in range(6)] + [f"{own[6]} {short}", f"{own[7]} {short}", own[8], passages[0], None, ""]
    out = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, _documents(spark, texts), "").collect()}
    # A document that is a repeated passage and nothing else is gone; one that had no text stays.
    assert out.keys() == set(range(len(texts))) - {9}
    for i in range(6):
        # A byte or two beside a passage may agree by chance.
        assert passages[i % 3][5:-5] not in out[i] and len(out[i]) >= 2 * len(own[i]) - 10
    assert all(out[i] == texts[i] for i in (6, 7, 8, 10, 11))


def test_pipeline_runs_on_odd_and_empty_tables(spark, scratch_dir, odd):
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    for name, rows in (("odd", [None, "", " \n", "one two", "one two", "x" * 300_000]), ("empty", [])):
        folder = f"{scratch_dir}/{name}"
        _documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        out = corpus_pipeline.run(spark, folder)
        assert {"doc_id", "sequence_id", "offset"} <= set(out.columns) and (out.count() > 0) == bool(rows)
