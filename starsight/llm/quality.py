"""Telling good documents from bad ones by co-training on their text and on facts about their page."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.hashing import WORD, Substrings, text_blocks
from starsight.llm.storage import read_table

METADATA = ("source", "lang", "n_chars")
FEATURES = 1 << 18
# Labelled documents that the models are fitted on, about, and as many others for them to label for each other.
FITTED = 12_000
ROUNDS = 3
# How sure a model must be of a document before the other learns from it.
CONFIDENT = 0.95
KEPT = 0.5
# Evidence (a likelihood ratio statistic) at which a feature counts half; chance alone seldom gives as much.
CLEAR = 12.0

BYTES = np.arange(256)
LETTER = (BYTES >= 128) | np.isin(BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
DIGIT = np.isin(BYTES, list(b"0123456789"))
SPACE = np.isin(BYTES, [32, 9, 10, 11, 12, 13])
KIND = np.select([SPACE, LETTER | DIGIT], [0, 1], 2)
CAPITAL = (BYTES >= 65) & (BYTES <= 90)
LOWER = np.where(CAPITAL, BYTES + 32, BYTES).astype(np.uint8)


class Sparse(NamedTuple):
    """A table of features that are present: row and feature of each, and the number of rows."""

    row: np.ndarray
    feature: np.ndarray
    rows: int

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Each row's sum of ``weights``."""
        return np.bincount(self.row, weights[self.feature], self.rows)

    def chosen(self, mask: np.ndarray) -> Sparse:
        number = np.cumsum(mask) - 1
        kept = mask[self.row]
        return Sparse(number[self.row[kept]], self.feature[kept], int(mask.sum()))


def both_views(texts: pa.Array, metadata: Sequence[pa.Array]) -> tuple[Sparse, Sparse]:
    """The words and symbols of each text; and facts about its page: ``metadata``, length and layout.

    A NULL text has no words, a NULL fact is a value like any other.
    """
    row, feature, layout = [], [], []
    for first, data, ends in text_blocks(texts):
        starts = np.concatenate([[0], ends[:-1]])
        of = np.repeat(np.arange(len(ends)), ends - starts)
        kind = KIND[data]
        at = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0))
        stops = np.append(at[1:], len(data))
        at, stops = at[kind[at] > 0], stops[kind[at] > 0]
        words = (Substrings(LOWER[data]).hash(at, stops) >> WORD(46)).astype(np.int64)
        found = np.unique(of[at] * FEATURES + words)
        row.append(found // FEATURES + first)
        feature.append(found % FEATURES)
        count = lambda mask: np.bincount(of, mask[data], len(ends))
        size, tokens = np.maximum(ends - starts, 1), np.maximum(np.bincount(of[at], minlength=len(ends)), 1)
        different = np.bincount(found // FEATURES, minlength=len(ends))
        layout.append(np.stack([size / 1e3, size / tokens / 50, different / tokens] + [count(m) / size for m in (CAPITAL, DIGIT, KIND == 2, SPACE, BYTES == 10)]))
    number = len(texts)
    facts = [np.round(np.log2(1 + 1e3 * values) * 4) for values in np.concatenate(layout, axis=1)] if layout else []
    for column in metadata:
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            values = column.cast(pa.float64()).to_numpy(zero_copy_only=False)
            facts.append(np.where(values >= 0, np.round(np.log2(np.maximum(values, 0) + 1) * 2), -1))
        else:
            facts.append(pd.util.hash_array(column.cast(pa.string()).fill_null("\0").to_numpy(zero_copy_only=False)) % 4000)
    codes = [(i * 4096 + np.nan_to_num(f, nan=4095).astype(np.int64) % 4096) % FEATURES for i, f in enumerate(facts)]
    page = Sparse(np.tile(np.arange(number), len(codes)), np.concatenate(codes or [np.zeros(0, np.int64)]), number)
    return Sparse(np.concatenate(row or [[]]).astype(np.int64), np.concatenate(feature or [[]]).astype(np.int64), number), page


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def telling(rows: Sparse, good: np.ndarray) -> np.ndarray:
    """How far to trust each feature to tell good rows from the others, from 0 to 1.

    The likelihood ratio behind it holds for rare features too: a few rows are enough if all are of one kind.
    """
    sizes = np.array([[good.sum()], [(1 - good).sum()]])
    having = np.stack([np.bincount(rows.feature, side[rows.row], FEATURES) for side in (good, 1 - good)])
    share = having.sum(axis=0) / max(len(good), 1)
    evidence = np.zeros(FEATURES)
    for seen, expected in ((having, sizes * share), (sizes - having, sizes * (1 - share))):
        evidence += 2 * (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))).sum(axis=0)
    power = np.maximum(evidence, 0) ** 4
    return power / (power + CLEAR**4)


def fitted(rows: Sparse, good: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression of ``good`` on the features of ``rows``; the last weight is the constant.

    The less a feature is to be trusted, the more its weight is penalized. Where that leaves no weight to speak of,
    because the feature is as frequent among good rows as among others, it is not computed.
    """
    trust = telling(rows, good)
    some = trust > 1e-3
    used, number = np.flatnonzero(some), np.cumsum(some) - 1
    kept = some[rows.feature]
    row, feature, trust = rows.row[kept], number[rows.feature[kept]], np.append(trust[used], 1)
    weights = np.zeros(len(used) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = chance(np.bincount(row, (weights * trust)[feature], rows.rows) + weights[-1]) - good
        slope = trust * np.bincount(feature, error[row], len(weights)) / max(len(good), 1) + penalty * weights
        slope[-1] = error.mean() if len(good) else 0
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    out = np.zeros(FEATURES + 1)
    out[used], out[-1] = (weights * trust)[:-1], weights[-1]
    return out


def combined(scores: np.ndarray, good: np.ndarray, steps: int = 60) -> np.ndarray:
    """A factor for each column of ``scores`` and a constant, by Newton's method: a calibration if there is one column."""
    columns = np.column_stack([scores, np.ones(len(scores))])
    factors = np.zeros(columns.shape[1])
    for _ in range(steps):
        p = chance(columns @ factors)
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + 1e-2 * np.eye(len(factors))
        factors += np.linalg.solve(curve, columns.T @ (good - p) - 1e-2 * factors)
    return factors


class Model(NamedTuple):
    """Weights of both views, each view's calibration and how the calibrated scores are combined."""

    words: np.ndarray
    page: np.ndarray
    calibrations: np.ndarray
    together: np.ndarray

    def scores(self, words: Sparse, page: Sparse) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of being good: by the words, by the page, and by both."""
        views = [c[0] * (rows.total(w) + w[-1]) + c[1] for rows, w, c in zip((words, page), self[:2], self.calibrations)]
        return *views, np.column_stack([*views, np.ones(words.rows)]) @ self.together


def co_trained(words: Sparse, page: Sparse, good: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Fit both views; ``good`` is 1 or 0, or NaN where no label is known.

    A fifth of the labelled rows is set aside for calibration. In each round, each view learns
    from the labels and from the rows that the other view is confident about.
    """
    labelled = ~np.isnan(good)
    aside = labelled & (np.arange(len(good)) % 5 == 0)
    if not aside.any() or not (labelled & ~aside).any():
        aside = labelled
    taught = [np.where(aside & (labelled.sum() > aside.sum()), np.nan, good) for _ in range(2)]
    views, known, weights, calibrations = (words, page), good[aside], [], []
    for turn in range(rounds):
        weights, calibrations = [], []
        for rows, labels in zip(views, taught):
            use = ~np.isnan(labels)
            weights.append(fitted(rows.chosen(use), labels[use]))
            score = rows.total(weights[-1]) + weights[-1][-1]
            calibrations.append(combined(score[aside][:, None], known))
        sure = [chance(c[0] * (rows.total(w) + w[-1]) + c[1]) for rows, w, c in zip(views, weights, calibrations)]
        for labels, other in zip(taught, reversed(sure)):
            told = ~labelled & (np.abs(other - 0.5) > CONFIDENT - 0.5)
            labels[~labelled] = np.nan
            labels[told] = other[told] > 0.5
    model = Model(*weights, np.array(calibrations), np.array([1.0, 1.0, 0.0]))
    *scores, _ = model.scores(words.chosen(aside), page.chosen(aside))
    return model._replace(together=combined(np.column_stack(scores), known))


class Judge(NamedTuple):
    """One model for each flaw, which tells the documents that have it from clean ones."""

    models: list[Model]

    def scores(self, words: Sparse, page: Sparse) -> list[np.ndarray]:
        """Log-odds of having none of the flaws: by the words, by the page, and by both."""
        each = [model.scores(words, page) for model in self.models]
        return [-np.logaddexp.reduce([-score for score in scores]) for scores in zip(*each)]


def judge(words: Sparse, page: Sparse, good: np.ndarray, toxic: np.ndarray) -> Judge:
    """Learn low quality and toxicity apart, each against clean documents; ``good`` is as in :func:`co_trained`."""
    low = (good == 0) & ~toxic
    flaws = [flaw for flaw in (low, (good == 0) & toxic) if flaw.any()] or [low]
    uses = [flaw | (good != 0) for flaw in flaws]
    return Judge([co_trained(words.chosen(use), page.chosen(use), good[use]) for use in uses])


def _flat(rows: Sparse) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(np.bincount(rows.row, minlength=rows.rows))]).astype(np.int32), rows.feature[np.argsort(rows.row, kind="stable")])


def _sparse(lists: pd.Series) -> Sparse:
    return Sparse(np.repeat(np.arange(len(lists)), lists.map(len)), np.concatenate([*lists, []]).astype(np.int64), len(lists))


def fit_quality(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA, sample: int = FITTED) -> Judge | None:
    """Models fitted on about ``sample`` of the labelled documents and as many others.

    ``labels`` has ``doc_id`` and ``good`` (boolean), and may have ``toxic`` (boolean), which tells
    toxic documents from those that are not good for another reason. Returns None without documents or labels.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(False)
    labels = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good"), F.max(toxic).alias("toxic"))
    drawn = labels.where(place < sample / max(labels.count(), 1))
    others = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int(min(1, sample / max(documents.count(), 1)) * (1 << 30))
    # The labels drawn have a fixed bound.
    chosen = documents.select("doc_id", "text", *metadata).join(F.broadcast(drawn), "doc_id", "left").where(F.col("good").isNotNull() | others)

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, page = both_views(batch.column(1), batch.columns[2:-2])
            yield pa.record_batch([batch.column(0), *batch.columns[-2:], _flat(words), _flat(page)], names=["doc_id", "good", "toxic", "words", "page"])

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id", ignore_index=True)
        good = frame["good"].astype("float64").to_numpy()
        toxic = frame["toxic"].eq(True).to_numpy(bool)
        parts = [np.ravel(part) for model in judge(_sparse(frame["words"]), _sparse(frame["page"]), good, toxic).models for part in model]
        return pd.DataFrame({"part": range(len(parts)), "values": parts})

    views = chosen.mapInArrow(view, "doc_id long, good boolean, toxic boolean, words array<long>, page array<long>")
    if drawn.isEmpty():
        return None
    parts = views.groupBy(F.lit(True)).applyInPandas(fit, "part int, values array<double>").collect()
    if not parts:
        return None
    values = [np.array(r["values"]) for r in sorted(parts, key=lambda r: r["part"])]
    each = zip(*(values[i::4] for i in range(4)))
    return Judge([Model(words, page, calibrations.reshape(2, 2), together) for words, page, calibrations, together in each])


def quality(model: Judge | None, spark: SparkSession, metadata: Sequence[str] = METADATA) -> Column:
    """``struct(score, words_score, page_score)``: the chance that a document is good, by both views and by each."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, words_score double, page_score double")
    def each(text: pa.Array, *facts: pa.Array) -> pa.Array:
        if sent.value is None:
            scores = [np.ones(len(text))] * 3
        else:
            words, page, both = sent.value.scores(*both_views(text, facts))
            scores = [chance(both), chance(words), chance(page)]
        return pa.StructArray.from_arrays([pa.array(s) for s in scores], names=["score", "words_score", "page_score"])

    return each("text", *metadata)


def good_labels(labels: DataFrame) -> DataFrame:
    """Documents labelled as of good quality and not toxic, against those that lack either; and which are toxic."""
    toxic = F.coalesce("toxic", F.lit(0)) != 0
    return labels.select("doc_id", ((F.col("quality") == 1) & ~toxic).alias("good"), toxic.alias("toxic"))


def scored_documents(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA) -> DataFrame:
    """Every row of ``documents`` as ``(doc_id, score, words_score, page_score, kept)``.

    ``kept`` is whether the score reaches ``KEPT``. Texts that are NULL or empty are
    judged by their page alone. Without labels every document scores 1.
    """
    score = quality(fit_quality(documents, labels, metadata), documents.sparkSession, metadata)
    return documents.select("doc_id", score.alias("q")).select("doc_id", "q.*", (F.col("q.score") >= KEPT).alias("kept"))


def good_documents(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = METADATA) -> DataFrame:
    """The rows of ``documents`` that :func:`scored_documents` keeps, with all their columns."""
    score = quality(fit_quality(documents, labels, metadata), documents.sparkSession, metadata)
    return documents.where(score["score"] >= KEPT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of the ``documents`` table in ``folder``, learnt from its ``labels`` table."""
    return scored_documents(read_table(spark, folder, "documents"), good_labels(read_table(spark, folder, "labels")))
