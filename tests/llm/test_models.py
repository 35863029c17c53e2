"""Classifiers, embeddings, tokenizing, packing and page rules, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsight.llm import language, neighbours, packing, pieces, quality, urls

TEXTS = [(1, "Hello  world! It's 12,345 o'clock.\n\n  Next"), (2, None), (3, ""), (3, ""), (4, "naïve 漢字 🙂 <|endoftext|> </s>"), (5, "ab " * 3000), (None, "x")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_learns_from_both_views(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    half = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    scored = quality.scored_documents(documents, quality.good_labels(labels.where(half)))
    assert scored.count() == documents.count()
    apart = scored.join(labels.where(~half), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.quality: r.kept for r in apart.collect()}
    assert kept[1] > 0.85 and kept[0] < 0.2


def test_quality_catches_rare_toxic_words_of_every_language(spark):
    # Made-up words: each language has five toxic ones, and few labelled documents hold any one of them.
    random.seed(7)
    documents, labels = [], []
    for i in range(4000):
        lang, toxic, low = "abcd"[i % 4], i % 100 < 8, 8 <= i % 100 < 22
        words = [f"{lang}{random.randrange(300)}" for _ in range(40)]
        words += [f"toxic{lang}{i // 100 % 5}"] * toxic + [f"junk{i % 3}"] * low
        documents.append((i, " ".join(words), "s", lang, 200))
        labels.append((i, int(not low), int(toxic)))
    documents = spark.createDataFrame(documents, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    known = F.floor(F.col("doc_id") / 500) % 2 == 0
    scored = quality.scored_documents(documents, quality.good_labels(labels.where(known))).join(labels.where(~known), "doc_id").join(documents, "doc_id")
    kept = {(r.toxic, r.lang): r.kept for r in scored.where("quality = 1").groupBy("toxic", "lang").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert min(kept[0, lang] for lang in "abcd") > 0.95 and max(kept[1, lang] for lang in "abcd") < 0.2, kept


def test_quality_without_labels_or_documents(spark):
    odd = spark.createDataFrame([(1, None, None, None, None), (1, "a", "s", "en", -5), (None, "", "s", None, 0)], "doc_id long, text string, source string, lang string, n_chars long")
    none = spark.createDataFrame([], "doc_id long, good boolean")
    assert [r.score for r in quality.scored_documents(odd, none).collect()] == [1.0] * 3
    one = spark.createDataFrame([(1, True)], none.schema)
    assert quality.good_documents(odd, one).columns == odd.columns
    assert quality.scored_documents(odd.limit(0), one).count() == 0


def test_languages_of_held_out_texts(spark, sf001):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (2, "12 !"), (3, "½"), (4, "² 12")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identified(odd, odd.withColumn("lang", F.lit("en"))).collect()} == {"und"}


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(neighbours, "SHARD", 60)
    centres = rng.normal(size=(30, 16))
    vectors = [centres[i % 30] + rng.normal(size=16) * 0.2 for i in range(200)]
    rows = [(i * 7 % 200, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, vectors[0].tolist(), None), (304, [None] * 16, 1)]
    got = {r.vec_id: r for r in neighbours.similar_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows + odd)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    near = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93} for i in unit}
    found = sum(got[i].n_links for i in unit)
    assert all(got[i].n_links <= len(near[i]) for i in unit) and found >= 0.95 * sum(map(len, near.values())) > 0
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def test_a_large_group_hides_no_lost_pairs():
    class Narrow(neighbours.SmallWorld):
        """Finds pairs with wide beams only."""

        def within(self, query, cosine, width):
            hits = np.flatnonzero(self.vectors @ query >= cosine)
            return hits if width > neighbours.BEAM or len(hits) > 2 else hits[:0]

    rng = np.random.default_rng(5)
    centres = np.concatenate([np.repeat(rng.normal(size=(1, 32)), 300, axis=0), np.repeat(rng.normal(size=(30, 32)), 2, axis=0)])
    vectors = centres + rng.normal(size=centres.shape) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    found = neighbours.audited_search(Narrow(vectors), vectors, 0.93)
    assert [len(hits) for hits in found] == [300] * 300 + [2] * 60


def test_rare_links_are_found_under_text_labels(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 1500)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 32))
    # Made-up pairs at a cosine of about 0.95; all other vectors lie far apart.
    vectors[1500:1560] = vectors[:60] + rng.normal(size=(60, 32)) * 0.33
    rows = [(i, v.tolist(), "only") for i, v in enumerate(vectors)]
    schema = "vec_id long, embedding array<double>, label string"
    got = {r.vec_id: r for r in neighbours.similar_embeddings(spark.createDataFrame(rows, schema)).where("n_links > 0").collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    first, second = np.nonzero(np.triu(unit @ unit.T >= 0.93, 1))
    assert len(first) > 30 and set(got) <= set(first) | set(second)
    assert sum(got[b].component_id == a for a, b in zip(first, second) if b in got) >= 0.95 * len(first)
    assert neighbours.similar_embeddings(spark.createDataFrame([], schema)).count() == 0


def test_pieces_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    out = pieces.encoded(spark.createDataFrame(TEXTS, "doc_id long, text string"), vocabulary("piece_bpe_32k.model")).collect()
    expected = {i: model.encode(t or "") for i, t in TEXTS}
    assert len(out) == len(TEXTS)
    for row in out:
        assert row.ids == expected[row.doc_id] and row.decoded == model.decode(expected[row.doc_id])


def test_packing_is_gapless_and_whole(spark):
    random.seed(5)
    added = [(6, "a <|endoftext|> b"), (7, "x\n <|endoftext|><|endoftext|>  y <|endoftext|"), (8, "one <|endoftext|>\n" * 500)]
    rows = TEXTS + added + [(i, " ".join(random.choices(["one", "two", "three"], k=random.randint(0, 900)))) for i in range(10, 90)]
    out = packing.packed_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), vocabulary("byte_bpe_50k.tiktoken")).toPandas()
    encoder = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ids = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows if i is not None}
    for r in out[out.doc_id.notna()].itertuples():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    ordered = out.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    sizes = out.groupby("sequence_id").length.sum()
    assert sizes.max() <= 1024 and len(sizes) <= 1.05 * out.length.sum() / 1024 + 1


def test_links_are_read_as_html(spark):
    pages = [
        (1, "http://a.net/x/y/1", '<link rel="canonical" href="../z?a=1&amp;b=2">'), (2, "http://a.net/x/z?a=1&b=2", '<link rel=canonical href="http://b.com/de/1">'),
        (3, "http://a.net/x", '<link rel="canonical" href="http://[bad">'),
    ]
    out = urls.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in out} == {1: "block", 2: "block", 3: "allow"}


def test_verdicts_follow_rules_and_redirects(spark):
    pages = [
        (1, "https://Shop.Example.org/es/x?q", ""), (2, "http://example.org/en/2", ""), (3, "//nowhere", None), (4, None, None),
        (5, "http://a.net/1", '<link rel="canonical" href="http://b.com/de/1">'), (6, "http://c.net/1", ""), (7, "http://d.com/fr/1", ""), (7, "http://d.com/fr/1", ""),
    ]
    redirects = spark.createDataFrame([("http://c.net/1", "http://a.net/1"), ("http://d.com/fr/1", "http://a.net/1")], "url string, target string")
    out = urls.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), redirects=redirects).collect()
    assert len(out) == len(pages)
    assert {r.page_id: (r.rule, r.verdict) for r in out} == {
        1: ("example.org/es/", "block"), 2: ("org/", "allow"), 3: (None, "allow"), 4: (None, "allow"),
        5: (None, "block"), 6: (None, "block"), 7: ("com/fr/", "allow"),
    }
