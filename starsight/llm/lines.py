"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.hashing import WORD, Substrings, mix, text_blocks
from starsight.llm.storage import read_table, stored

SIMILARITY = 0.8
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# A word is known by 42 bits of its hash; the first 17 of them count how many lines hold it.
TOKEN, BUCKET, RANK = 42, 17, 6
# Rows of one word beyond which its lines are dealt to several groups, and rows sent along at a time.
LARGE_GROUP, SENT = 8_000, 200_000
# A line's signature: each word flips one of 256 bits, so two lines differ in no more bits than words.
BITS = ["bits0", "bits1", "bits2", "bits3"]
# What each line sends to the group of every word in its prefix.
ROW = {"token": "<u8", "part": "<u4", "doc": "<i8", "text_hash": "<i8", "line": "<i4", "words": "<i4", "place": "<i4", "set": "<u8"} | dict.fromkeys(BITS, "<u8")
LAST = (1 << 63) - 1
# What a line is known by: ids may be NULL or shared by different texts.
KEY = ["doc", "text_hash", "line"]
NEAR = [f"near_{k}" for k in KEY]
# Bits that mark which lines' words are needed.
MARKS = 1 << 22


def line_words(texts: pa.Array, rank: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """``(text, line, start, token)``: for each line with a word its text's position, its number there and the place
    of its first token; and the lines' distinct tokens, rarest first where ``rank`` has a number for each bucket."""
    for first, data, ends in text_blocks(texts):
        space = SPACE[data]
        breaks = np.flatnonzero(np.diff(space, prepend=True, append=True))
        inner = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]
        inner = np.unique(inner[~(space[inner - 1] | space[inner])])
        if len(inner):  # a text's end also ends a word
            breaks = np.sort(np.concatenate([breaks, inner, inner]))
        starts = breaks[::2]
        token = Substrings(data).hash(starts, breaks[1::2]) >> WORD(64 - TOKEN)
        newlines = np.flatnonzero(data == 10)
        text = np.searchsorted(ends, starts, "right")
        newline = np.searchsorted(newlines, starts)
        number = newline - np.searchsorted(newlines, np.concatenate([[0], ends[:-1]]))[text]
        changes = np.flatnonzero(np.diff(newline + text, prepend=-1))
        for at in range(0, len(changes), 1 << 16):
            lines = changes[at : at + (1 << 16)]
            stop = changes[at + (1 << 16)] if at + (1 << 16) < len(changes) else len(token)
            tokens = token[lines[0] : stop]
            if rank is not None:
                tokens = tokens | rank[tokens >> WORD(TOKEN - BUCKET)] << WORD(TOKEN)
            line = np.repeat(np.arange(len(lines), dtype=WORD), np.diff(lines, append=stop))
            keys = np.sort(line << WORD(TOKEN + RANK) | tokens)
            keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
            start = np.flatnonzero(np.diff(keys >> WORD(TOKEN + RANK), prepend=WORD(1 << 20)))
            yield text[lines] + first, number[lines], start, keys & WORD((1 << TOKEN + RANK) - 1)


def _lines_by_bucket(documents: DataFrame) -> np.ndarray:
    """How many lines hold a word of each hash bucket; the number of buckets bounds what comes back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET, np.int64)
        for batch in batches:
            for *_, tokens in line_words(batch.column(0)):
                total += np.bincount((tokens >> WORD(TOKEN - BUCKET)).astype(np.int64), minlength=1 << BUCKET)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    rows = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << BUCKET, np.int64)
    total[rows["bucket"]] = rows["n"]
    return total


def least_overlap(sizes: int | np.ndarray | Column, similarity: float) -> int | np.ndarray | Column:
    """Common words that two lines of ``sizes`` words together need for ``similarity`` (a Jaccard index)."""
    needed = sizes * (similarity / (1 + similarity)) - 1e-9
    return F.ceil(needed) if isinstance(sizes, Column) else np.ceil(needed)


def _prefixes(documents: DataFrame, similarity: float) -> tuple[DataFrame, int]:
    """Rows of ``ROW`` for each word in a line's prefix, packed into one binary value per task and shard."""
    lines = _lines_by_bucket(documents)
    # Twice the logarithm is enough to order words by rarity.
    rank = np.minimum(2 * np.log2(lines + 1), (1 << RANK) - 1).astype(WORD)
    groups = (lines // LARGE_GROUP + 1).astype(WORD)
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(partitions, int(lines.sum() * (1 - similarity)) // 500_000)

    def rows_of(docs: np.ndarray, hashes: np.ndarray, text: np.ndarray, line: np.ndarray, start: np.ndarray, token: np.ndarray) -> dict[str, np.ndarray]:
        words = np.diff(start, append=len(token))
        bit, quarter = WORD(1) << (token & WORD(63)), token >> WORD(6) & WORD(3)
        bits = {b: np.bitwise_xor.reduceat(np.where(quarter == WORD(i), bit, WORD(0)), start) for i, b in enumerate(BITS)}
        whole = np.add.reduceat(mix(token), start)
        place = np.arange(len(token)) - np.repeat(start, words)
        # Similar lines share a word among the rarest of each; what is left after these is too few.
        chosen = place <= np.repeat(words - np.ceil(similarity * words - 1e-9).astype(np.int64), words)
        of = np.repeat(np.arange(len(start)), words)[chosen]
        token, doc, text_hash = token[chosen], docs[text][of], hashes[text][of]
        parts = groups[(token & WORD((1 << TOKEN) - 1)) >> WORD(TOKEN - BUCKET)]
        # Part 0 is a word's only one; a frequent word's parts count from 1.
        part = np.where(parts > 1, mix((doc ^ text_hash).astype(WORD) * WORD(31) + line[of].astype(WORD)) % parts + WORD(1), 0)
        found = {"token": token, "part": part, "doc": doc, "text_hash": text_hash, "line": line[of], "words": words[of], "place": place[chosen], "set": whole[of]} | {b: v[of] for b, v in bits.items()}
        return {k: found[k].astype(kind) for k, kind in ROW.items()}

    def packed(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        rows = {k: np.concatenate([p[k] for p in parts]) for k in ROW}
        shard = mix(rows["token"] + rows["part"]) % WORD(shards)
        order = np.argsort(shard, kind="stable")
        edges = np.flatnonzero(np.diff(shard[order], prepend=WORD(shards)))
        values = [b"".join(rows[k][at].tobytes() for k in ROW) for at in np.split(order, edges[1:])]
        return pa.record_batch([pa.array(shard[order][edges].astype(np.int64)), pa.array(values, pa.binary())], names=["shard", "rows"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            docs = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False)
            hashes = batch.column(1).to_numpy()
            for found in line_words(batch.column(2), rank):
                waiting.append(rows_of(docs, hashes, *found))
                size += len(waiting[-1]["doc"])
                if size > SENT:
                    yield packed(waiting)
                    waiting, size = [], 0
        if size:
            yield packed(waiting)

    return documents.select("doc_id", F.xxhash64("text"), "text").mapInArrow(send, "shard long, rows binary"), shards


FOUND = (
    f"token long, place int, doc long, text_hash long, line int, words int, {', '.join(f'{b} long' for b in BITS)}, "
    "copy boolean, near_doc long, near_text_hash long, near_line int, distance double, others boolean"
)


def nearest_earlier(rows: dict[str, np.ndarray], similarity: float) -> pd.DataFrame:
    """Lines of one shard that have a counterpart, as rows of ``FOUND``.

    ``copy`` marks lines with the words of an earlier one: equally many, with equal bits and an equal sum of
    64-bit hashes. Of the others, all of a group are compared by length, place and bits, and those that may be similar to
    another are returned with their closest earlier line; ``others`` says whether there are more
    to choose from. Lines of a word that has several groups are returned in any case, because no group sees all of them.
    """
    group = rows["part"].astype(WORD) << WORD(TOKEN + RANK) | rows["token"]
    ordered = np.sort(group)
    shared = (rows["part"] > 0) | np.isin(group, ordered[1:][ordered[1:] == ordered[:-1]])
    rows = {k: v[shared] for k, v in (rows | {"group": group}).items()}
    order = np.lexsort([rows[k] for k in ("line", "text_hash", "doc", "set", *BITS, "words", "group")])
    rows = {k: v[order] for k, v in rows.items()}
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(rows[k]) != 0 for k in ("group", "words", *BITS, "set")], axis=0)
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = np.any([rows[k] != rows[k][first] for k in KEY], axis=0)
    copies = pd.DataFrame({k: rows[k][later & (rows["place"] == 0)] for k in KEY}).assign(token=0, place=0, words=0, copy=True, others=False, **dict.fromkeys(BITS, 0))

    rows = {k: v[new] for k, v in rows.items()}
    order = np.lexsort([rows[k] for k in ("line", "text_hash", "doc", "group")])
    group, doc, text_hash, line, words, place = (rows[k][order] for k in ("group", *KEY, "words", "place"))
    bits = [rows[b][order] for b in BITS]
    distance, near, linked = np.full(len(order), np.inf), np.full(len(order), -1), rows["part"][order] > 0
    candidates = np.where(linked, 2, 0)
    i, step = np.arange(len(order)), 0
    while len(i):
        step += 1
        i = i[i + step < len(order)]
        i = i[group[i] == group[i + step]]
        j = i + step
        sizes = words[i] + words[j]
        needed = least_overlap(sizes, similarity)
        most = sizes - 2 * needed
        fits = np.flatnonzero(np.minimum(words[i] - place[i], words[j] - place[j]) >= needed)
        apart = np.zeros(len(fits), np.int64)
        for part in bits:
            apart += np.bitwise_count(part[i[fits]] ^ part[j[fits]])
            near_enough = apart <= most[fits]
            fits, apart = fits[near_enough], apart[near_enough]
        a, b, away = i[fits], j[fits], apart / sizes[fits]
        linked[a] = linked[b] = True
        candidates[b] += 1
        closer = away < distance[b]
        distance[b[closer]], near[b[closer]] = away[closer], a[closer]
    has = near >= 0
    found = pd.DataFrame({"token": rows["token"][order].view(np.int64), "place": place, "doc": doc, "text_hash": text_hash, "line": line, "words": words, "copy": False, "others": candidates > 1} | {b: v.view(np.int64) for b, v in zip(BITS, bits)})
    found["near_doc"] = pd.array(np.where(has, doc[near], 0), "Int64").copy()
    found["near_text_hash"] = pd.array(np.where(has, text_hash[near], 0), "Int64").copy()
    found["near_line"] = pd.array(np.where(has, line[near], 0), "Int32").copy()
    found["distance"] = distance
    found.loc[~has, NEAR] = pd.NA
    return pd.concat([found[linked], copies]).reindex(columns=[c.split()[0] for c in FOUND.split(", ")])


def _read(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` (``doc, text_hash, line``) with their text.

    A bitmap of fixed size tells most other lines apart before anything is shuffled.
    """
    place = F.pmod(F.xxhash64(*KEY), F.lit(MARKS))
    word, bit = (place / 64).cast("int").alias("word"), F.expr("shiftleft(1L, int(place % 64))")
    marks = lines.select(place.alias("place")).groupBy((F.col("place") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("marks"))
    every = documents.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    marked = every.withColumn("place", place).withColumn("word", word).join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(bit) != 0)
    return marked.select(*KEY, "text").join(lines.select(*KEY), KEY, "left_semi")


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The lines of those ``pairs`` (``KEY`` and ``NEAR``) whose words are similar enough."""
    near = texts.select(*(F.col(k).alias(near) for k, near in zip(KEY, NEAR)), F.col("text").alias("near_text"))

    @F.pandas_udf("boolean")
    def similar(lines: pd.Series, others: pd.Series) -> pd.Series:
        out = []
        for line, other in zip(lines, others):
            # Bytes are split at ASCII white space alone.
            words, near_words = set(line.encode().split()), set(other.encode().split())
            out.append(len(words & near_words) >= least_overlap(len(words) + len(near_words), similarity))
        return pd.Series(out, dtype=bool)

    both = pairs.join(texts, KEY).join(near, NEAR)
    return both.where(similar("text", "near_text")).select(*KEY).distinct()


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc, text_hash, line)`` of every line whose words are similar to those of an earlier line.

    A line is a set of words between ASCII white space; similarity is the sets' Jaccard
    index, and "earlier" goes by ``doc_id``, then by a hash of the text, then by place in it. Every line of the
    input counts as an earlier one, even if it is itself removed. Lines without a word
    match nothing. A NULL ``doc_id`` comes last, as the number ``LAST``.

    Words are ordered by rarity, so that similar lines share one of the few words in their
    prefixes. Each word's lines meet in one group (a frequent word's in several, of bounded size),
    where length, place and a bit signature rule out nearly all pairs. Each line is then verified
    against its closest earlier one, and only lines that fail and have others against those.
    """
    prefixes, shards = _prefixes(documents, similarity)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        parts: dict[str, list[np.ndarray]] = {k: [] for k in ROW}
        width = sum(np.dtype(kind).itemsize for kind in ROW.values())
        for value in frame["rows"]:
            size, at = len(value) // width, 0
            for k, kind in ROW.items():
                parts[k].append(np.frombuffer(value, kind, size, at))
                at += size * np.dtype(kind).itemsize
        return nearest_earlier({k: np.concatenate(v) for k, v in parts.items()}, similarity)

    found = stored(prefixes.groupBy("shard").applyInPandas(search, FOUND), "lines")
    copies = found.where("copy").select(*KEY).distinct()
    has_near = F.col("near_doc").isNotNull()
    # A line's first row has all it needs; its words in common with others are gathered beside it.
    lines = stored(
        found.where("not copy")
        .groupBy(*KEY, "words", *BITS)
        .agg(
            F.min(F.when(has_near, F.struct("distance", *NEAR))).alias("near"),
            # Whether a line has any other earlier line to be compared with.
            (F.bool_or("others") | ~F.min(F.when(has_near, F.struct(*NEAR))).eqNullSafe(F.max(F.when(has_near, F.struct(*NEAR))))).alias("others"),
            F.sort_array(F.collect_set(F.struct("token", "place"))).alias("prefix"),
        )
        .join(copies, KEY, "left_anti"),
        "suspects",
    )
    texts = stored(_read(documents, lines), "texts")
    closest = lines.where("near is not null").select(*KEY, *(f"near.{k}" for k in NEAR))
    similar = stored(_similar(closest, texts, similarity), "similar")
    prefixed = lines.select(*KEY, "words", *BITS, "others", F.col("prefix.token").alias("tokens"), F.inline("prefix"))
    open_lines = prefixed.where("others").join(similar, KEY, "left_anti")
    others = prefixed.select("token", *(F.col(c).alias(f"near_{c}") for c in prefixed.columns if c != "token"))
    apart = sum(F.bit_count(F.col(b).bitwiseXOR(F.col(f"near_{b}"))) for b in BITS)
    sizes = F.col("words") + F.col("near_words")
    possible = F.least(F.col("words") - F.col("place"), F.col("near_words") - F.col("near_place"))
    rest = (
        open_lines.join(others, "token")
        .where(F.struct(*NEAR) < F.struct(*KEY))
        .where(possible >= least_overlap(sizes, similarity))
        .where(apart <= sizes - 2 * least_overlap(sizes, similarity))
        .where(F.array_min(F.array_intersect("tokens", "near_tokens")) == F.col("token"))
        .select(*KEY, *NEAR)
    )
    return copies.unionByName(similar).unionByName(_similar(rest, texts, similarity))


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without the lines that :func:`repeated_lines` finds; all columns stay.

    A document that loses every line keeps its row with an empty text. Texts without a
    repeated line, NULL among them, stay as they are. Rows with the same ``doc_id`` and
    text count as one document delivered again: they lose the same lines. No documents give no rows.
    """
    gone = repeated_lines(documents, similarity).groupBy(F.col("doc").alias("__doc"), F.col("text_hash").alias("__text_hash")).agg(F.collect_set("line").alias("__gone"))
    kept = F.filter(F.split("text", "\n"), lambda _, n: ~F.array_contains("__gone", n))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    same = (F.coalesce("doc_id", F.lit(LAST)) == F.col("__doc")) & (F.xxhash64("text") == F.col("__text_hash"))
    joined = documents.join(gone, same, "left")
    return joined.withColumn("text", text).select(*documents.columns)


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in ``folder`` without repeated lines: ``(doc_id, text)``, one row per document."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
