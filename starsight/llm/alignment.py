"""Which tokens of two tokenizers cover the same text, and how often each pair meets in a corpus."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.packing import PATTERN
from starsight.llm.storage import read_table, stored

SPACE = "▁"
# Bytes of output that a task holds before it sends them on, about.
SENT = 1 << 23


def inner_tokens(ends: list[int], others: list[int]) -> tuple[list[int], list[int]]:
    """Positions of the tokens in each list that end where no token of the other does.

    The lists hold where each token ends, ascending, and close at the same place. All other tokens end a
    group: a stretch of text that both cut at its two ends and nowhere else together.

    Diagonal run skipping: while tokens match one to one, both lists agree at a constant
    shift between their positions. Stretches of doubling length are compared at that shift until
    one differs, then halving ones up to the difference. From there the two lists are walked until
    they meet again, which gives the next shift.
    """
    inner, other_inner = [], []
    i = j = 0
    size = len(ends)
    while i < size:
        end, other = ends[i], others[j]
        if end == other:
            i, j, step, growing = i + 1, j + 1, 1, True
            while step:
                if i < size and ends[i : i + step] == others[j : j + step]:
                    i, j = i + step, j + step
                    step = step * 2 if growing else step // 2
                else:
                    step, growing = step // 2, False
            continue
        while end != other:
            if end < other:
                inner.append(i)
                i += 1
                end = ends[i]
            else:
                other_inner.append(j)
                j += 1
                other = others[j]
        i, j = i + 1, j + 1
    return inner, other_inner


class TokenAligner:
    """Encodes texts with a byte-level BPE vocabulary (A) and a SentencePiece model (B) and groups their tokens."""

    def __init__(self, ranks: str, model: str) -> None:
        with open(ranks, "rb") as file:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.bytes_encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = range(self.pieces.get_piece_size())
        named = map(self.pieces.id_to_piece, pieces)
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(named)]
        self.piece_sizes = np.array([len(p) for p in self.piece_bytes])
        self.token_sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.token_sizes[list(tokens.values())] = [len(token) for token in tokens]
        # Every id as decimal text with what may follow it in a list of groups: , | for A and , ; for B.
        self.written = np.array([b"%d%s" % (i, after) for size, marks in ((len(self.token_sizes), b",|"), (len(pieces), b",;")) for after in (marks[:1], marks[1:]) for i in range(size)])

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of A and B and, for each, whether it ends a group; None if ``text`` is empty or either can't give it back."""
        spaced = " " + text
        ids = self.bytes_encoding.encode_ordinary(spaced)
        others = self.pieces.encode(text)
        whole = spaced.encode()
        if not text or b"".join(map(self.piece_bytes.__getitem__, others)) != whole or self.bytes_encoding.decode_bytes(ids) != whole:
            return None
        ids, others = np.array(ids), np.array(others)
        inner, other_inner = inner_tokens(np.cumsum(self.token_sizes[ids]).tolist(), np.cumsum(self.piece_sizes[others]).tolist())
        last, other_last = np.ones(len(ids), bool), np.ones(len(others), bool)
        last[inner] = other_last[other_inner] = False
        return ids, others, last, other_last

    def groups(self, ids: np.ndarray, others: np.ndarray, last: np.ndarray, other_last: np.ndarray) -> bytes:
        """The groups as text: ids of A, a bar and ids of B, with semicolons between groups."""
        stop, other_stop = np.flatnonzero(last) + 1, np.flatnonzero(other_last) + 1
        # In the text, a group's tokens of A follow the earlier groups' of B; those of B follow its own of A.
        place = np.arange(len(ids)) + np.append(0, other_stop)[np.cumsum(last) - last]
        other_place = np.arange(len(others)) + stop[np.cumsum(other_last) - other_last]
        row = np.empty(len(ids) + len(others), np.int64)
        row[place] = ids + last * len(self.token_sizes)
        row[other_place] = others + other_last * len(self.piece_sizes) + 2 * len(self.token_sizes)
        return self.written[row].tobytes().replace(b"\0", b"")[:-1]


_aligners: dict[tuple[str, str], TokenAligner] = {}


def _aligner(ranks: str, model: str) -> TokenAligner:
    """This Python worker's aligner for two vocabulary files sent along with the job."""
    if (ranks, model) not in _aligners:
        _aligners[ranks, model] = TokenAligner(SparkFiles.get(ranks), SparkFiles.get(model))
    return _aligners[ranks, model]


def aligned_tokens(documents: DataFrame, ranks: str, model: str) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) encoded by two tokenizers, with tokens grouped where both cut the text.

    ``ranks`` is the path of a byte-level BPE vocabulary (A), which encodes the text after a space;
    ``model`` that of a SentencePiece BPE model (B), which adds the space itself. Special tokens'
    strings are ordinary text.

    Returns ``(doc_id, n_a, n_b, groups, links)`` row for row. ``groups`` lists each group's ids, such as
    ``5,7|9;8|3,4``: ids of A, a bar, ids of B. ``links`` holds, for each group, its last ids ``a`` and ``b``,
    the only two whose bytes end together, as little-endian unsigned 64-bit integers ``a << 32 | b``.
    A text that is NULL or empty, or that either tokenizer can't give back byte by byte, has no tokens.
    """
    spark = documents.sparkSession
    sent = {os.path.basename(f) for f in spark.sparkContext.listFiles}
    for path in (ranks, model):
        if os.path.basename(path) not in sent:
            spark.sparkContext.addFile(path)
    names = os.path.basename(ranks), os.path.basename(model)
    columns = ["doc_id", "n_a", "n_b", "groups", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*names)
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = aligner.align(text.as_py() or "")
                if found is None:
                    rows.append((doc, 0, 0, b"", b""))
                    continue
                ids, others, last, other_last = found
                links = ids[last].astype("<u8") << np.uint64(32) | others[other_last].astype("<u8")
                rows.append((doc, len(ids), len(others), aligner.groups(*found), links.tobytes()))
                size += len(rows[-1][3]) + len(rows[-1][4])
                if size > SENT:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=columns)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=columns)

    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, links binary")


def link_counts(links: DataFrame) -> DataFrame:
    """``(pair, n)``: how often each pair of ids is linked in the column ``links`` of :func:`aligned_tokens`.

    Of two linked tokens, one ends with the other's bytes. So each token has at most as many
    partners as it has bytes, and the number of pairs is bounded by the vocabularies' size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, total = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u8"), return_counts=True)
            merged = np.union1d(pairs, new)
            sums = np.zeros(len(merged), np.int64)
            sums[np.searchsorted(merged, pairs)] = total
            sums[np.searchsorted(merged, new)] += n
            pairs, total = merged, sums
        yield pa.record_batch([pairs.view(np.int64), total], names=["pair", "n"])

    return links.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_strength(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A link's count is how often its two ids are linked in the whole table. ``n_best`` counts a row's
    links whose count is the highest that their id of B has with any id of A, ties included;
    ``count_sum`` adds up the counts.
    """
    spark = aligned.sparkSession
    # Bounded by the vocabularies, not by the corpus: see link_counts.
    counts = link_counts(aligned).toPandas().sort_values("pair")
    highest = counts.groupby(counts["pair"] & 0xFFFFFFFF)["n"].transform("max")
    table = spark.sparkContext.broadcast((counts["pair"].to_numpy().view(np.uint64), counts["n"].to_numpy(), (counts["n"] == highest).to_numpy()))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def strength(links: pd.Series) -> pd.DataFrame:
        pairs, n, best = table.value
        places = [np.searchsorted(pairs, np.frombuffer(row, "<u8")) for row in links]
        return pd.DataFrame({"n_links": [len(p) for p in places], "n_best": [int(best[p].sum()) for p in places], "count_sum": [int(n[p].sum()) for p in places]})

    return aligned.withColumn("__strength", strength("links")).select(*(c for c in aligned.columns if c != "links"), "__strength.*")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every row of the ``documents`` table in ``folder``.

    ``tokenizers`` is the folder of the vocabulary files (default: environment variable ``TOKENIZER_DIR``).
    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``; a row without
    tokens has zeros and an empty digest.
    """
    ranks, model = (os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = aligned_tokens(read_table(spark, folder, "documents"), ranks, model)
    kept = stored(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"), "links")
    return with_link_strength(kept).select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
