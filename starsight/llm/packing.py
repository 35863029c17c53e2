"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import base64
import json
import os
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starsight.llm.storage import read_table, stored

CAPACITY = 1024
END = 2
# How byte-level BPE vocabularies of this kind split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space inside a run of white space, where cutting would change how the run is split.
INSIDE_RUN = re.compile(r"\s \s|\s \Z")
# Words whose ids one Python worker remembers before it starts afresh.
REMEMBERED = 500_000


def added_tokens_file(ranks: str) -> str:
    return os.path.splitext(ranks)[0] + ".json"


class ByteEncoder(dict):
    """Token ids as packed little-endian 32-bit integers; remembers those of each word after a space.

    The file holds a byte-level BPE vocabulary as ranks. The ``.json`` file of the same name
    beside it lists added tokens: where a text holds one, that is a token of its own, and
    the text before and after is encoded separately.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        with open(added_tokens_file(path), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.added = {token: np.array([number], "<u4").tobytes() for token, number in added.items()}
        # Of two that start at one place, the longer counts; without any, nothing matches.
        self.any_added = re.compile("(" + ("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)") + ")")

    def packed(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.packed(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        # Added tokens stand at the odd places.
        parts = self.any_added.split(text)
        return b"".join(self.added[part] if i % 2 else self.between(part) for i, part in enumerate(parts))

    def between(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        first, *words = text.split(" ")
        if not words or INSIDE_RUN.search(text):
            return self.packed(text)
        return self.packed(first) + b"".join(map(self.__getitem__, words))


_encoders: dict[str, ByteEncoder] = {}


def _encoder(name: str) -> ByteEncoder:
    if name not in _encoders:
        _encoders[name] = ByteEncoder(SparkFiles.get(name))
    return _encoders[name]


def document_pieces(documents: DataFrame, ranks: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``) and cut those longer than ``capacity``.

    Each document's ids are followed by ``end``. Only a longer document is cut, into full
    pieces after a first one that takes the odd tokens. A NULL text counts as empty: its
    one token is ``end``. ``ranks`` is the path of the vocabulary; see :class:`ByteEncoder`. Returns ``(doc_id, piece,
    start, length, ids_crc32, task, place)``; ``place`` numbers a task's pieces of one length.
    """
    spark = documents.sparkSession
    name = os.path.basename(ranks)
    sent = {os.path.basename(f) for f in spark.sparkContext.listFiles}
    for path in (ranks, added_tokens_file(ranks)):
        if os.path.basename(path) not in sent:
            spark.sparkContext.addFile(path)
    last = int(end).to_bytes(4, "little")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen = _encoder(name), Counter()
        for frame in frames:
            rows = []
            for i, text in enumerate(frame["text"]):
                ids = encoder.encode(text or "") + last
                tokens = len(ids) // 4
                stops = range(tokens % capacity or capacity, tokens + 1, capacity) if tokens > capacity else [tokens]
                start = 0
                for piece, stop in enumerate(stops):
                    length = stop - start
                    rows.append((i, piece, start, length, crc32(ids[4 * start : 4 * stop]), seen[length]))
                    seen[length] += 1
                    start = stop
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32", "place"])
            out.insert(0, "doc_id", frame["doc_id"].take(out.pop("row")).array)
            yield out

    cut_rows = documents.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, place long")
    return cut_rows.withColumn("task", F.spark_partition_id())


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where to put ``counts[length]`` items of each length, for as few bins as possible.

    Items above a third of the capacity go at most two to a bin: from the longest down,
    each is matched with the longest other that still fits. The others then go, longest
    first, where the least room is left over. Bins with the same contents are planned
    as one, so the plan's size depends on the capacity and not on the number of items.

    Returns rows ``(length, first, last, sequence, offset)``: items ``first`` to ``last - 1``
    of that length go to consecutive bins from ``sequence`` on, each at ``offset``.
    """
    left, used = dict(counts), defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []
    bins: dict[int, list[tuple[int, int]]] = {}
    opened = 0

    def put(length: int, number: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], used[length] + number, sequence, offset))
        used[length] += number
        left[length] -= number

    def room(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in bins:
                insort(gaps, gap)
                bins[gap] = []
            bins[gap].append((sequence, number))

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= capacity - length and left[n] > (n == length)), None)
            number = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, number, opened, 0)
            if partner is not None:
                put(partner, number, opened, length)
            room(capacity - length - (partner or 0), opened, number)
            opened += number
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                number = -(-left[length] // (capacity // length))
                room(capacity, opened, number)
                opened += number
                continue
            gap = gaps[at]
            sequence, free = bins[gap].pop()
            if not bins[gap]:
                del bins[gap], gaps[at]
            number = min(free, left[length])
            put(length, number, sequence, capacity - gap)
            room(gap, sequence + number, free - number)
            room(gap - length, sequence, number)
    return plan


def packed_documents(documents: DataFrame, ranks: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Pack all ``documents`` into sequences of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per
    piece; repeated rows and NULL ids are packed like any other, no documents give no rows.

    Only the number of pieces per length, a table no longer than ``capacity``, is planned
    centrally. Each piece then finds its place by its rank among those of its length,
    which tasks count on their own and sums over tasks make unique.
    """
    spark = documents.sparkSession
    pieces = stored(document_pieces(documents, ranks, capacity, end), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    tables = defaultdict(list)
    for length, first, _, sequence, offset in packing_plan(counts, capacity):
        tables[length].append((first, sequence, offset))
    places = spark.sparkContext.broadcast({n: np.array(rows, np.int64).T for n, rows in tables.items()})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        for n, rows in pd.Series(range(len(length))).groupby(length.to_numpy()):
            first, sequence, offset = places.value[n]
            ranks = rank.to_numpy()[rows]
            at = np.searchsorted(first, ranks, "right") - 1
            out[rows, 0], out[rows, 1] = sequence[at] + ranks - first[at], offset[at]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    ranked = pieces.join(offsets, ["length", "task"]).withColumn("at", place("length", F.col("earlier") + F.col("place")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def packed_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every row of the ``documents`` table in ``folder``.

    ``tokenizers`` is the folder of the vocabulary (default: environment variable ``TOKENIZER_DIR``).
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_documents(read_table(spark, folder, "documents"), ranks)
