"""Language identification from the characters of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.storage import read_table

UNDETERMINED = "und"
FEATURES = 1 << 15
# Labelled texts used to fit the weights, about; document frequencies come from all of them.
FIT_TEXTS = 6000
# Odd multipliers that spread one, two and three characters over the features.
SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features (hashed runs of one to three lower-cased characters) of a whole text, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    grams, total = codes * SPREAD[0], np.zeros(FEATURES, np.int64)
    for n in range(1, 4):
        total += np.bincount(grams >> np.uint32(17), minlength=FEATURES)
        if n == 3 or len(codes) <= n:
            break
        grams = grams[:-1] * SPREAD[1] + codes[n:] * SPREAD[2]
    found = np.flatnonzero(total)
    return found, total[found]


def weighted(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of ``text`` with unit-length TF-IDF weights."""
    found, counts = gram_counts(text)
    values = (1 + np.log(counts)) * idf[found]
    return found, values / (np.linalg.norm(values) or 1)


class FollowTheLeader:
    """Multinomial logistic regression fitted online by the follow-the-regularised-leader rule with elastic-net penalties."""

    def __init__(self, classes: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.lead, self.squares = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        lead = self.lead[:, features]
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.squares[:, features])) / self.rate + self.l2)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        error = softmax(weights @ values)
        error[label] -= 1
        slope = error[:, None] * values
        squares = self.squares[:, features]
        self.lead[:, features] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.rate * weights
        self.squares[:, features] = squares + slope**2


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the logits' probabilities fit ``labels`` best."""
    choices = np.geomspace(0.02, 20, 120)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit(texts: pd.DataFrame, languages: list[str], idf: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Weights (one row per language) from ``texts`` (``text``, ``lang``), scaled by the temperature a fifth of them sets."""
    order = np.random.default_rng(7).permutation(len(texts))
    rows = [weighted(texts["text"].iat[i], idf) for i in order]
    labels = np.array([languages.index(texts["lang"].iat[i]) for i in order])
    aside = len(rows) // 5
    model = FollowTheLeader(len(languages))
    for _ in range(rounds):
        for (features, values), label in zip(rows[aside:], labels[aside:]):
            model.learn(features, values, label)
    weights = model.weights()
    if not aside:
        return weights
    return weights / _temperature(np.array([weights[:, f] @ v for f, v in rows[:aside]]), labels[:aside])


def identified(documents: DataFrame, labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> DataFrame:
    """The language of every whole text in ``documents`` (``doc_id``, ``text``).

    Learns from ``labelled`` (``text``, ``lang``; rows with a NULL or empty one are left out).
    Feature frequencies cover all its rows, the weights are fitted on about ``fit_texts`` of
    them, as many of each language as there are or an equal share. Returns ``(doc_id,
    lang_pred, score)`` row for row: a language of ``labelled`` and its probability, or
    ``und`` and 0 for a text that is NULL or has no letter, or when nothing was learnt.
    """
    spark = documents.sparkSession
    usable = labelled.select("text", "lang").where("text <> '' and lang is not null")

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(FEATURES, np.int64)
        for frame in frames:
            for text in frame["text"]:
                found[gram_counts(text)[0]] += 1
        at = np.flatnonzero(found)
        yield pd.DataFrame({"feature": at, "texts": found[at]})

    # One row per feature: the number of features bounds what comes back.
    known = usable.select("text").mapInPandas(frequencies, "feature int, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    idf = np.zeros(FEATURES)
    idf[known["feature"]] = np.log((1 + sum(sizes.values())) / (1 + known["texts"])) + 1

    def fitted(frame: pd.DataFrame) -> pd.DataFrame:
        weights = fit(frame.sort_values(["lang", "text"]), languages, idf)
        return pd.DataFrame({"lang": languages, "weights": list(weights)})

    weights = np.zeros((0, FEATURES))
    if languages:
        share = fit_texts / len(languages)
        chance = F.coalesce(*(F.when(F.col("lang") == k, F.lit(min(1.0, share / n))) for k, n in sizes.items()))
        drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < chance * (1 << 20)
        rows = usable.where(drawn).groupBy(F.lit(True)).applyInPandas(fitted, "lang string, weights array<double>").collect()
        if rows:
            weights = np.array([r["weights"] for r in sorted(rows, key=lambda r: r["lang"])])
    model = spark.sparkContext.broadcast((idf, np.ascontiguousarray(weights.T)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        idf, by_feature = model.value
        out = []
        for text in texts:
            if not by_feature.size or not text or not any(map(str.isalpha, text)):
                out.append((UNDETERMINED, 0.0))
                continue
            features, values = weighted(text, idf)
            chances = softmax(values @ by_feature[features])
            out.append((languages[int(chances.argmax())], float(chances.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return documents.select("doc_id", predict("text").alias("found")).select("doc_id", "found.lang_pred", "found.score")


def held_out(documents: DataFrame) -> DataFrame:
    """``documents`` with ``held_out``: the third of ids that no model learns from."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return documents.withColumn("held_out", F.coalesce(third == 1, F.lit(False)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of the ``documents`` table in ``folder``, learnt from the ids that are not held out."""
    documents = read_table(spark, folder, "documents")
    found = identified(documents, held_out(documents.select("doc_id", "text", "lang")).where("not held_out and doc_id is not null"))
    return held_out(found).select("doc_id", "held_out", "lang_pred", "score")
