"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.components import connected_components
from starsight.llm.storage import read_table, stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
# Members of a shard beyond which it is dealt out again by more of its bits.
LARGE_SHARD = 2000


def fingerprint_of(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of ``text``: each bit as most of its shingles' hashes have it.

    Words are what stands between ASCII white space, A-Z lower-cased. Fewer words
    than a shingle has make one shingle; no words give zero.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start : start + 4096]
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint_of`` as a column."""

    @F.pandas_udf("long")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return each(text)


class Tree:
    """A BK-tree of integers under Hamming distance; a node's children are keyed by their distance to it."""

    def __init__(self) -> None:
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, code: int) -> int:
        new = len(self.codes)
        at = 0 if new else None
        while at is not None:
            distance = (code ^ self.codes[at]).bit_count()
            following = self.children[at].get(distance)
            if following is None:
                self.children[at][distance] = new
            at = following
        self.codes.append(code)
        self.children.append({})
        return new

    def within(self, code: int, radius: int) -> Iterator[int]:
        """Positions of the codes at most ``radius`` bits from ``code``, by edges that can lead to one."""
        open_nodes = [0] if self.codes else []
        while open_nodes:
            at = open_nodes.pop()
            distance = (code ^ self.codes[at]).bit_count()
            if distance <= radius:
                yield at
            children = self.children[at]
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])


def spanning_links(codes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links at most ``radius`` bits long that connect all codes which such links connect."""
    tree, parent = Tree(), list(range(len(codes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, code in enumerate(codes):
        for j in tree.within(code, radius):
            a, b = root(i), root(j)
            if a != b:
                parent[a] = b
                yield code, codes[j]
        tree.add(code)


def _blocks(bits: list[int], count: int) -> list[list[int]]:
    return [part.tolist() for part in np.array_split(np.array(bits), count)]


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keys(bits: list[int], radius: int) -> list[list[int]]:
    """Sets of ``bits`` of which codes ``radius`` bits apart agree in one at least: all pairs of ``radius + 2`` blocks."""
    return [a + b for a, b in combinations(_blocks(bits, radius + 2), 2)]


def fingerprint_links(codes: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints (column ``code``, distinct) reachable in steps of ``radius`` bits.

    Codes that differ in ``radius`` bits agree in two of ``radius + 2`` blocks, so
    each pair of blocks deals the codes into shards and every link lies inside one.
    Each shard has a BK-tree of its own. A large shard is dealt out again by pairs
    of blocks of its other bits, which leaves so few bits free that its size has a
    fixed bound.
    """
    first = _keys(list(range(BITS)), radius)

    def dealt(df: DataFrame, keys: list[tuple[int, list[int]]]) -> DataFrame:
        choices = [F.struct(F.lit(n).alias("part"), F.col("code").bitwiseAND(F.lit(_mask(bits)).cast("long")).alias("value")) for n, bits in keys]
        return df.select("code", F.explode(F.array(*choices)).alias("shard")).select("code", "shard.part", "shard.value")

    rows = dealt(codes.select("code"), list(enumerate(first)))
    sizes = rows.groupBy("part", "value").agg(F.count("*").alias("members")).where("members > 1")
    shards = stored(rows.join(sizes, ["part", "value"]), "shards")
    again = [
        dealt(
            shards.where((F.col("members") > LARGE_SHARD) & (F.col("part") == n)),
            [((n + 1) * 1000 + m, bits + more) for m, more in enumerate(_keys(sorted(set(range(BITS)) - set(bits)), radius))],
        )
        for n, bits in enumerate(first)
    ]
    small = shards.where(F.col("members") <= LARGE_SHARD).select("code", "part", "value")
    if not shards.where(F.col("members") > LARGE_SHARD).isEmpty():
        for more in again:
            small = small.unionByName(more)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []
        for batch in batches:
            for part, value, code in zip(*(batch.column(c).to_pylist() for c in ("part", "value", "code"))):
                if (part, value) != shard:
                    yield found(members)
                    shard, members = (part, value), []
                members.append(code)
        yield found(members)

    def found(members: list[int]) -> pa.RecordBatch:
        wrap = (1 << BITS) - 1
        signed = lambda v: v - (1 << BITS) if v >> (BITS - 1) else v
        pairs = [(signed(a), signed(b)) for a, b in spanning_links([m & wrap for m in members], radius)]
        return pa.record_batch([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return small.repartition("part", "value").sortWithinPartitions("part", "value").mapInArrow(search, "a long, b long")


def simhash_groups(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns ``(doc_id, fingerprint, component_id, code, root)``, one row per row of
    ``documents`` (which needs ``doc_id`` and ``text``). ``component_id`` is the
    smallest ``doc_id`` reached from the document in steps of at most ``max_bits``
    bits, ``code`` the fingerprint as a number, ``root`` the group's smallest one.
    A NULL text counts as empty; all texts without a word share fingerprint zero.
    A NULL ``doc_id`` takes part but is never a ``component_id`` unless its group has
    no other. Repeated rows stay repeated.
    """
    marked = stored(documents.select("doc_id", fingerprint(F.col("text"), words).alias("code")), "fingerprints")
    firsts = marked.groupBy("code").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(marked.select("code").distinct(), max_bits))
    grouped = firsts.join(roots, firsts["code"] == roots["node"], "left").select("code", "first", F.coalesce("component", "code").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    found = grouped.select("code", "root").join(least, "root")
    return marked.join(found, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id", "code", "root"
    )


def without_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Columns stay as they are, further ones included. Of rows that repeat that
    ``doc_id`` within one group, one stays.
    """
    groups = simhash_groups(documents, words, max_bits)
    ids = stored(groups.select("doc_id", "component_id", "root"), "groups")
    first = ids.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    rows = first.groupBy("doc_id").agg(F.count("*").alias("__rows"))
    kept = documents.join(rows.withColumnRenamed("doc_id", "__kept"), F.col("doc_id").eqNullSafe(F.col("__kept"))).drop("__kept")
    if rows.where("__rows > 1").isEmpty():
        return kept.drop("__rows")
    repeated = kept.where("__rows > 1").withColumn("__code", fingerprint(F.col("text"), words))
    roots = groups.select(F.col("code").alias("__code"), F.col("root").alias("__root"), F.col("component_id").alias("__least")).distinct()
    once = (
        repeated.join(roots, "__code")
        .where(F.col("doc_id").eqNullSafe(F.col("__least")))
        .dropDuplicates(["doc_id", "__root"])
    )
    return kept.where("__rows = 1").select(*documents.columns).unionByName(once.select(*documents.columns))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of the ``documents`` table in ``folder``."""
    return simhash_groups(read_table(spark, folder, "documents"))
