"""From raw documents to packed training sequences.

Keeps the documents that a quality classifier accepts, removes lines that repeat earlier
ones, keeps one of each group of near copies, cuts out long passages that occur more than
once, and packs what is left into sequences of equal length.

``run(spark, folder)`` reads the ``documents`` and ``labels`` tables in ``folder``. The byte-level
vocabulary for packing is looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starsight.llm.lines import without_repeated_lines
from starsight.llm.packing import packed_documents
from starsight.llm.quality import good_documents, good_labels
from starsight.llm.repeats import without_repeats
from starsight.llm.simhash import without_near_duplicates
from starsight.llm.storage import read_table, stored


# Bytes of a passage that may not repeat: over fifty words, if they have four letters each.
PASSAGE = 255
# Documents that a Python worker is sent at a time. Some are very long, and each worker holds a batch several times over.
BATCH = 1000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with the session's Arrow batches limited to ``BATCH`` documents, also when its result is written."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
        return stage(spark, docs, folder)

    return limited


@in_small_batches
def accept_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier, fitted on the labels in ``folder``, takes for good."""
    return good_documents(docs, good_labels(read_table(spark, folder, "labels")))


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier line."""
    return without_repeated_lines(docs)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return without_near_duplicates(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of over fifty words that occur more than once; those with nothing else go."""
    return without_repeats(docs, PASSAGE, drop_emptied=True)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, each with its sequence and place there."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", accept_good),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
