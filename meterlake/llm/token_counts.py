"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut where no token can reach across, each distinct piece is counted
once, and the merges of all new pieces run side by side: pieces are rows of one
ragged array of symbols, and in every step each row applies its own lowest-ranked
pair everywhere it occurs. Rows that have no pair left leave the array.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm.texts import Memo, in_slices

#: Unicode white space; a run of it and the word after it are split without regard to what surrounds them.
SPACE = r"\t-\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
PIECE = re.compile(f"[{SPACE}]+[^{SPACE}]*|[^{SPACE}]+")
NO_RANK = np.iinfo(np.int64).max


class MergeRanks:
    """The merges of a BPE vocabulary, applied to many symbol sequences at once."""

    def __init__(self, vocab: dict[str, int], merges: list) -> None:
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.vocab = vocab
        self.base = max(vocab.values()) + 1
        made: set[str] = set()
        for left, right in pairs:
            if left + right in made:
                raise ValueError(f"two merges make {left + right!r}: equal pairs can't be merged together")
            made.add(left + right)
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, NO_RANK where the vocabulary has none."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], NO_RANK)

    def count(self, sequences: list[str]) -> np.ndarray:
        """How many symbols each non-empty sequence keeps when no pair is left to merge."""
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        symbols = np.fromiter((self.vocab[c] for s in sequences for c in s), np.int64, int(lengths.sum()))
        row = np.repeat(np.arange(len(sequences)), lengths)
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where(row[1:] == row[:-1], self.ranks(symbols[:-1], symbols[1:]), NO_RANK)
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            live = lowest < NO_RANK
            at = np.flatnonzero(live & (rank == lowest))
            if not len(at):
                break
            # In a run such as "aaa" the pairs overlap: every second one counts, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            symbols[at] = self.made[rank[at]]
            live[at + 1] = False
            lengths -= np.bincount(row[at], minlength=len(lengths))
            symbols, row = symbols[live], row[live]
        return lengths


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does, special strings inside texts included."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        kind = parts["pre_tokenizer"] or {}
        if parts["model"]["type"] != "BPE" or parts["normalizer"] or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space"):
            raise ValueError("a byte-level BPE vocabulary without normaliser or prefix space is needed")
        self.ranks = MergeRanks(parts["model"]["vocab"], parts["model"]["merges"])
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.space = self.split(" ")[0][0]
        special = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.memo = Memo(self._count_pieces)
        self.words = Memo(self.ranks.count)

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The text cut before white space.

        A piece stands for a space and the piece itself, unless it starts with a space: that one
        is then not part of the text. So most texts are cut by one plain split.
        """
        if "  " in text:
            return [" " + piece for piece in PIECE.findall(text)]
        first, *rest = text.split(" ")
        return [" " + first, *rest] if first else rest

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        parts: list[list[str]] = []
        extra = []
        for piece in pieces:
            if piece.isalpha() and piece.isascii():  # one word after a space
                parts.append([self.space + piece])
                extra.append(0)
                continue
            piece = piece[1:] if piece[:1] == " " else " " + piece
            runs = self.special.split(piece) if self.special else [piece]
            extra.append(len(runs) - 1)
            parts.append([word for run in runs if run for word, _ in self.split(run)])
        self.words.learn(parts)
        return [sum(map(self.words.__getitem__, words)) + n for words, n in zip(parts, extra, strict=True)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        cut = [self.pieces(text) for text in texts]
        self.memo.learn(cut)
        return [sum(map(self.memo.__getitem__, pieces)) for pieces in cut]


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(spark: SparkSession, vocabulary: str, text: Column) -> Column:
    """The number of tokens of ``text``, 0 for null, under the tokenizers file at ``vocabulary``.

    The file is read once on the driver; its size does not depend on the data.
    No begin, end or other added token counts, nothing is truncated or padded.
    """
    definition = spark.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(definition.value)
        for batch in batches:
            yield pd.Series([n for part in in_slices(batch) for n in counter.count(part)], dtype="int64")

    return counted(text)


def token_lengths(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``.

    Null and empty texts have no bytes and no tokens. Repeated rows and null
    ids stay as they are; other columns are ignored. Every row is worked on in
    the task that reads it, so nothing is shuffled and no source can be hot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, vocabulary, F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
