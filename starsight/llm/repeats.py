"""Removing long passages that occur more than once, found with a suffix array."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.hashing import WORD, Substrings, text_blocks
from starsight.llm.storage import read_table, stored

LENGTH = 400
# Bytes of the string whose smallest hash decides where a passage is compared.
ANCHOR = 64
# Distinct stretches with one anchor beyond which their passages are counted one by one instead.
LARGE_GROUP = 20_000
# Bytes that one suffix array covers, about.
SORTED = 1 << 18
END = 0xFF


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` sorted by the ``depth`` bytes or more that start there; after the last byte comes the first."""
    size = len(data)
    bits = size.bit_length()
    # Where two ranks and a position fit in one number, sorting numbers is several times as fast as sorting positions.
    fits = 3 * bits <= 63
    known = min(7, 2 * bits // 8) if fits else 7
    keys = np.zeros(size, np.int64)
    for i in range(max(known, 1)):
        keys = keys << 8 | np.roll(data, -i)
    known = max(known, 1)
    while True:
        if fits and 2 * bits >= 8:
            keys = np.sort(keys << bits | np.arange(size))
            order, keys = keys & (1 << bits) - 1, keys >> bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        if known >= min(depth, size):
            return order
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
        keys = rank << bits | np.roll(rank, -known)
        known *= 2


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position of ``data``, a ring, also start at another.

    Threshold-bounded interval expansion: starting from the interval of all suffixes, the
    Burrows-Wheeler transform extends strings backward, breadth first. A string's interval
    ends where the common prefix with the next suffix is as long as the string itself, so
    common prefixes come out by increasing value. After ``length`` rounds, neighbours that no
    interval has separated share ``length`` bytes or more.
    """
    size = len(data)
    order = suffix_order(data, length + 1)
    before = data[order - 1]
    # Where each suffix goes when the byte before it is put in front.
    moved = np.empty(size, np.int64)
    moved[np.argsort(before, kind="stable")] = np.arange(size)
    parted = np.zeros(size + 1, bool)
    parted[np.cumsum(np.bincount(data, minlength=256))] = parted[0] = True
    # The first round's intervals are those of the single bytes.
    starts = np.flatnonzero(parted[:-1])
    stops = np.append(starts[1:], size)
    owner, number = np.full(size + 1, -1), 0
    for _ in range(1, length):
        if not len(starts):
            break
        sizes = stops - starts
        inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        to = moved[inside]
        owner[to] = np.repeat(np.arange(number, number + len(starts)), sizes)
        number += len(starts)
        to.sort()
        first = (owner[to - 1] != owner[to]) | parted[to] | (to == 0)
        last = np.append(first[1:], True)
        starts, stops = to[first], to[last] + 1
        new = ~parted[stops]
        starts, stops = starts[new], stops[new]
        parted[stops] = True
    same = ~parted
    found = np.zeros(size, bool)
    found[order[same[:-1] | same[1:]]] = True
    return found


def stretches(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Every string of ``length`` bytes in ``texts``, in runs that have their anchor in common.

    A string's anchor is the ``ANCHOR`` bytes in it with the smallest hash, the leftmost of
    equals, so equal strings have equal anchors at equal places. Yields ``(text, first,
    count, lead, anchor, stretch)``: starts from ``first`` on, ``count`` of them, in the text at
    that position; the bytes before the anchor; hashes of the anchor and of the whole run.
    """
    width = length - ANCHOR + 1
    for before, data, ends in text_blocks(texts):
        total = len(data) - length + 1
        if total < 1:
            continue
        hashes = Substrings(data)
        at = np.arange(len(data) - ANCHOR + 1)
        # Hash and place in one number: its minimum is the leftmost smallest hash.
        keys = hashes.hash(at, at + ANCHOR) >> WORD(32) << WORD(32) | at.astype(WORD)
        padded = np.full(-(-len(keys) // width) * width, ~WORD(0))
        padded[: len(keys)] = keys
        parts = padded.reshape(-1, width)
        onward = np.minimum.accumulate(parts, axis=1).ravel()
        back = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(back[:total], onward[width - 1 : width - 1 + total]) & WORD(0xFFFFFFFF)).astype(np.int64)
        text = np.searchsorted(ends, np.arange(total), "right") if len(ends) < 2 else np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:total]
        inside = np.arange(total) + length <= ends[text]
        new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1) | np.diff(inside, prepend=False))
        count = np.diff(new, append=total)
        first, count = new[inside[new]], count[inside[new]]
        place, text = anchor[first], text[first]
        start = np.concatenate([[0], ends[:-1]])[text]
        whole = hashes.hash(first, first + count - 1 + length) ^ (place - first).astype(WORD)
        yield text + before, first - start, count, place - first, hashes.hash(place, place + ANCHOR), whole


RUN = "anchor long, stretch long, doc long, text_hash long, first long, count long, lead long"
COVER = "anchor long, stretch long, at long, starts long"


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, text_hash = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for text, first, count, lead, anchor, stretch in stretches(batch.column(2), length):
                columns = [anchor.view(np.int64), stretch.view(np.int64), doc[text], text_hash[text], first, count, lead]
                yield pa.record_batch(columns, names=["anchor", "stretch", "doc", "text_hash", "first", "count", "lead"])

    return documents.mapInArrow(find, RUN)


def _with_partners(pieces: DataFrame, length: int) -> DataFrame:
    """Those of ``pieces`` that can have a passage in common with another piece of their anchor.

    A passage reaches half of its bytes beside the anchor to one side of it at least, so
    the two pieces agree in that half, on the left or on the right.
    """
    half = (length - ANCHOR) // 2
    left = F.substring("piece", F.greatest(F.col("lead") - half, F.lit(0)) + 1, F.least("lead", F.lit(half)) + ANCHOR)
    right = F.substring("piece", F.col("lead") + 1, F.lit(half + ANCHOR))
    sides = pieces.select("anchor", "stretch", F.explode(F.array(F.xxhash64(F.lit("left"), left), F.xxhash64(F.lit("right"), right))).alias("side"))
    again = sides.groupBy("anchor", "side").agg(F.count("*").alias("n")).where("n > 1")
    found = sides.join(again, ["anchor", "side"]).select("anchor", "stretch")
    return stored(pieces.join(found, ["anchor", "stretch"], "left_semi").select("anchor", "stretch", "piece"), "pieces")


def _covered(pieces: DataFrame, length: int) -> DataFrame:
    """``COVER`` rows: which passages of ``pieces`` (``anchor, stretch, bytes``) occur in another place, as runs of starts."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > SORTED and row[0] != last:
                    yield sorted_together(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size, last = size + len(row[2]) + 1, row[0]
        if waiting:
            yield sorted_together(waiting)

    def sorted_together(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(piece + bytes([END]) for *_, piece in rows), np.uint8)
        ends = np.cumsum([len(piece) + 1 for *_, piece in rows])
        owner = np.repeat(np.arange(len(rows)), np.diff(ends, prepend=0))
        found = repeated_starts(data, length) & (np.arange(len(data)) + length < ends[owner])
        first = np.flatnonzero(found & ~np.roll(found, 1))
        last = np.flatnonzero(found & ~np.roll(found, -1))
        at, rows_at = first - np.concatenate([[0], ends[:-1]])[owner[first]], owner[first]
        keys = np.array([row[:2] for row in rows], np.int64).reshape(-1, 2)[rows_at]
        return pa.record_batch([keys[:, 0], keys[:, 1], at, last - first + 1], names=["anchor", "stretch", "at", "starts"])

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, COVER)


def _covered_one_by_one(pieces: DataFrame, length: int) -> DataFrame:
    """As :func:`_covered`, for anchors with any number of pieces: counts each passage by its hash."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, stretch, piece in zip(*(column.to_pylist() for column in batch.columns)):
                at = np.arange(len(piece) - length + 1)
                passage = Substrings(np.frombuffer(piece, np.uint8)).hash(at, at + length).view(np.int64)
                yield pa.record_batch([np.full(len(at), anchor), np.full(len(at), stretch), at, passage], names=["anchor", "stretch", "at", "passage"])

    passages = pieces.mapInArrow(single, "anchor long, stretch long, at long, passage long")
    again = passages.groupBy("anchor", "passage").agg(F.count("*").alias("n")).where("n > 1")
    return passages.join(again, ["anchor", "passage"]).select("anchor", "stretch", "at", F.lit(1).cast("long").alias("starts"))


def with_repeats(documents: DataFrame, length: int = LENGTH, name: str = "repeats") -> DataFrame:
    """``documents`` with a column ``name``: the spans (``start``, ``stop`` in UTF-8 bytes) that repeated passages cover.

    A passage of ``length`` bytes is repeated if it also starts at any other place, in
    the same text or another, overlaps included; it never runs across texts. All its
    occurrences count, the first too. Spans of one text may touch or overlap and have no
    order; texts without any have NULL. A NULL text is empty. Repeated rows are texts of their own.

    Only passages with equal anchors can be equal. Runs of passages that are equal as a whole
    need no further look; where an anchor stands in different surroundings, a suffix
    array over those finds the passages that agree.
    """
    key = [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("text").alias("text_hash")]
    texts = documents.select(*key, F.col("text").cast("binary").alias("text"))
    runs = stored(_runs(texts, length), "runs")
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") == F.max("stretch")).alias("alike")).where("n > 1")
    shared = stored(runs.join(anchors.drop("n"), "anchor"), "shared")
    kinds = (
        shared.where("not alike")
        .groupBy("anchor", "stretch")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc", "text_hash", "first", "count", "lead")).alias("one"))
    )
    wanted = kinds.groupBy("one.doc", "one.text_hash").agg(F.collect_list(F.struct("anchor", "stretch", "one.first", "one.count", "one.lead")).alias("wanted"))
    cut = lambda w: F.struct(w["anchor"], w["stretch"], w["lead"], F.substring("text", w["first"] + 1, w["count"] + (length - 1)).alias("piece"))
    once = texts.join(wanted, ["doc", "text_hash"]).select(F.inline(F.transform("wanted", cut)))
    pieces = _with_partners(stored(once.toDF("anchor", "stretch", "lead", "piece"), "cut"), length)
    large = stored(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > LARGE_GROUP).select("anchor"), "large")
    if large.isEmpty():
        covered = _covered(pieces, length)
    else:
        covered = _covered(pieces.join(large, "anchor", "left_anti"), length).unionByName(_covered_one_by_one(pieces.join(large, "anchor"), length))
    whole = kinds.where("n > 1").select("anchor", "stretch", F.lit(0).cast("long").alias("at"), F.lit(None).cast("long").alias("starts"))
    some = shared.where("not alike").join(covered.unionByName(whole), ["anchor", "stretch"])
    start = F.col("first") + F.col("at")
    spans = some.select("doc", "text_hash", start.alias("start"), (start + F.coalesce("starts", "count") - 1 + length).alias("stop")).unionByName(
        shared.where("alike").select("doc", "text_hash", F.col("first").alias("start"), (F.col("first") + F.col("count") - 1 + length).alias("stop"))
    )
    by_text = spans.groupBy(F.col("doc").alias("__doc"), F.col("text_hash").alias("__text_hash")).agg(F.collect_set(F.struct("start", "stop")).alias(name))
    same = (key[0] == F.col("__doc")) & (key[1] == F.col("__text_hash"))
    return documents.join(by_text, same, "left").drop("__doc", "__text_hash")


def left_over(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes of ``text`` outside ``spans``, and the number of separate pieces taken out."""
    if spans is None or not len(spans):
        return text, 0
    kept, at, taken = [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if start > at or not taken:
            kept.append(text[at:start])
            taken += 1
        at = max(at, stop)
    return b"".join(kept) + text[at:], taken


def without_repeats(documents: DataFrame, length: int = LENGTH, drop_emptied: bool = False) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all columns stay.

    Characters that a cut divides go as well. All rows stay, unless ``drop_emptied`` is set: then
    those of which the cuts leave nothing but white space go. See :func:`with_repeats` for what is repeated.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else left_over(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(texts, repeats)])

    left = with_repeats(documents, length, "__repeats").withColumn("text", cut("text", "__repeats"))
    if drop_emptied:
        left = left.where(F.col("__repeats").isNull() | F.col("text").rlike(r"\S"))
    return left.select(*documents.columns)


def repeat_digests(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document the bytes it has, the bytes and separate spans removed, and a SHA-256 digest of what is left."""
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, spans in zip(frame["text"], frame["repeats"]):
                text = text or b""
                kept, taken = left_over(text, spans)
                rows.append((len(text), len(text) - len(kept), taken, hashlib.sha256(kept).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
            out.insert(0, "doc_id", frame["doc_id"].array)
            yield out

    marked = with_repeats(documents.select("doc_id", "text"), length)
    return marked.select("doc_id", F.col("text").cast("binary").alias("text"), "repeats").mapInPandas(digest, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every row of the ``documents`` table in ``folder`` after repeated passages are removed."""
    return repeat_digests(read_table(spark, folder, "documents"))
