"""SentencePiece encoding by backtracking over longest matches, and decoding."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm.storage import read_table

SPACE = "▁"
NEVER = float("-inf")
# Characters of words, and pairs of pieces, that one Python worker remembers before it starts afresh.
REMEMBERED = 8_000_000


class PieceEncoder:
    """Encodes text with a SentencePiece BPE model, without running its merges.

    The merge result is the one sequence of pieces in which every two neighbours
    are compatible: merging the two alone gives the same two again. It is found from
    left to right. An Aho-Corasick automaton gives the longest piece at a position;
    if it does not fit the piece before it, its shorter prefixes are tried, and if none
    fits, the last piece is taken back. A bitfield marks positions from which no
    encoding led on, so none is tried twice and the work stays linear.
    """

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        plain = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.score = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # A piece that its own merges do not lead to never comes out.
        steps = {p: self._merge_steps(p) for p in self.score}
        reached = [p for p, (parts, _, _) in steps.items() if len(parts) == 1]
        self.left_steps = {p: steps[p][1] for p in reached}
        self.right_steps = {p: steps[p][2] for p in reached}
        self.longest = ahocorasick.Automaton()
        for piece in reached:
            self.longest.add_word(piece, (len(piece) - 1, piece))
        self.longest.make_automaton()
        self.prefixes = {p: [p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.left_steps] for p in reached}
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.remembered = 0

    def _merge_steps(self, text: str) -> tuple[list[str], list[tuple[float, str]], list[tuple[float, str]]]:
        """``text`` merged by score, best first and leftmost of equals.

        Returns what is left at the end and, before each merge, the merge's score with
        the last part (for use as a left neighbour) and with the first part (as a right one).
        """
        parts, as_left, as_right = list(text), [], []
        while True:
            score, back = max(((self.score.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(NEVER, 0))
            as_left.append((score, parts[-1]))
            as_right.append((score, parts[0]))
            if score == NEVER:
                return parts, as_left, as_right
            parts[-back : 2 - back] = [parts[-back] + parts[1 - back]]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` anew gives the two again: no merge across their border ever comes first."""
        if len(self.fits) > REMEMBERED // 16:
            self.fits.clear()
        fit = self.fits[left, right] = self._remerged(self.left_steps[left], self.right_steps[right])
        return fit

    def _remerged(self, lefts: list[tuple[float, str]], rights: list[tuple[float, str]]) -> bool:
        i = j = 0
        while True:
            (left_score, last), (right_score, first) = lefts[i], rights[j]
            across = self.score.get(last + first, NEVER)
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == NEVER:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _run(self, text: str) -> list[str]:
        """Pieces of a text whose every character is a piece."""
        # Matches come by their end, so the last one noted at a start is its longest.
        at_start = {end - size: piece for end, (size, piece) in self.longest.iter(text)}
        fits, prefixes = self.fits, self.prefixes
        failed = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        position, piece, last = 0, at_start.get(0), None
        while position < len(text):
            shorter = iter(prefixes[piece]) if piece else iter(())
            while piece:
                end = position + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fit = last is None or fits.get((last, piece))
                    if fit or (fit is None and self._compatible(last, piece)):
                        break
                piece = next(shorter, None)
            if piece:
                pieces.append(piece)
                position, last = end, piece
                piece = at_start.get(end)
            else:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(last)
                pieces.pop()
                piece = next(iter(prefixes[last]), None)
                last = pieces[-1] if pieces else None
        return pieces

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of one word; characters outside the vocabulary become their bytes' ids."""
        if self.ids.keys() >= set(word):
            return tuple([self.ids[p] for p in self._run(word)])
        out: list[int] = []
        for known, characters in groupby(word, self.ids.__contains__):
            text = "".join(characters)
            out += [self.ids[p] for p in self._run(text)] if known else [self.bytes[b] for b in text.encode()]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``, as the library gives them without begin and end ids.

        No piece goes on past a space, so words (each with the spaces before it) are
        encoded apart and frequent ones only once.
        """
        text = self.model.normalize(text) if text else ""
        out: list[int] = []
        words = self.words
        for word in _words(text):
            ids = words.get(word)
            if ids is None:
                ids = self._word(word)
                self.remembered += len(word)
                if self.remembered > REMEMBERED:
                    words.clear()
                    self.remembered = len(word)
                words[word] = ids
            out += ids
        return out


def _words(text: str) -> Iterator[str]:
    """``text`` cut before each run of spaces."""
    parts = text.split(SPACE)
    if parts[0]:
        yield parts[0]
    spaces = ""
    for part in parts[1:]:
        spaces += SPACE
        if part:
            yield spaces + part
            spaces = ""
    if spaces:
        yield spaces


_encoders: dict[str, PieceEncoder] = {}


def _encoder(name: str) -> PieceEncoder:
    """This Python worker's encoder for a model file sent along with the job."""
    if name not in _encoders:
        with open(SparkFiles.get(name), "rb") as file:
            _encoders[name] = PieceEncoder(file.read())
    return _encoders[name]


def encoded(documents: DataFrame, model: str) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with their ids and the text decoded from them.

    ``model`` is the path of a SentencePiece BPE model. Returns ``(doc_id, ids array<int>,
    decoded)`` row for row; a NULL or empty text has no ids and decodes to an empty text.
    """
    _send(documents.sparkSession, model)
    name = os.path.basename(model)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name)
        for frame in frames:
            ids = [encoder.encode(t or "") for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": ids, "decoded": [encoder.model.decode(i) for i in ids]})

    return documents.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids array<int>, decoded string")


def _send(spark: SparkSession, model: str) -> None:
    if os.path.basename(model) not in {os.path.basename(f) for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(model)


def encoding_digests(documents: DataFrame, model: str) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids (decimal, joined by commas) and of the decoded text."""
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded(documents, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def piece_encoding(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the SentencePiece encoding of every row of the ``documents`` table in ``folder``.

    ``tokenizers`` is the folder of the model file (default: environment variable ``TOKENIZER_DIR``).
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(read_table(spark, folder, "documents"), model)
