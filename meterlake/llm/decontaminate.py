"""Benchmark decontamination by Wu-Manber search over words.

The windows of all benchmark items are the patterns. A shift table over blocks
of words tells how far a search may jump from any position; where it may not
jump, the block's bucket names the windows that end in it, and each is compared
word by word. Most of a clean document is never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.texts import words_of
from meterlake.session import materialize

#: Result of a search: words in the text, hit words, their intervals (word positions, end exclusive), items found.
OVERLAP = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


@dataclass
class PatternTables:
    """Shift and bucket tables for all windows of one length."""

    length: int
    block: int = 0
    shift: dict[tuple, int] = field(default_factory=dict)
    buckets: dict[tuple, list[tuple[str | None, list[bytes], int]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.block = min(3, self.length)

    def add(self, item: str | None, words: list[bytes]) -> None:
        """Enter every window of the item's words."""
        reach = self.length - self.block
        for at in range(len(words) - self.block + 1):
            key = tuple(words[at : at + self.block])
            self.shift[key] = min(self.shift.get(key, reach + 1), max(0, reach - at))
            if at >= reach:
                self.buckets.setdefault(key, []).append((item, words, at - reach))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, str | None]]:
        """The start of each occurring window and its item."""
        length, block, far = self.length, self.block, self.length - self.block + 1
        end = length
        while end <= len(words):
            key = tuple(words[end - block : end])
            jump = self.shift.get(key, far)
            if jump == 0:
                start = end - length
                for item, own, at in self.buckets[key]:
                    if own[at] == words[start] and own[at : at + length] == words[start:end]:
                        yield start, item
            end += jump or 1


class PatternSet:
    """Tables for the windows of benchmark items, one for each window length."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        self.tables: dict[int, PatternTables] = {}
        for item, text in items:
            if words := words_of(text):
                length = min(window, len(words))
                self.tables.setdefault(length, PatternTables(length)).add(item, words)

    def overlap(self, text: str | None, before: dict | None) -> tuple[int, int, list, list]:
        """What OVERLAP lists, joined with what an earlier search of the same text found."""
        words = words_of(text)
        found = [(s["start"], s["end"]) for s in before["spans"]] if before is not None else []
        items = set(before["items"]) if before is not None else set()
        for length, table in self.tables.items():
            for start, item in table.search(words):
                found.append((start, start + length))
                if item is not None:
                    items.add(item)
        spans: list[list[int]] = []
        for start, end in sorted(found):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        return len(words), sum(b - a for a, b in spans), [{"start": a, "end": b} for a, b in spans], sorted(items)


def _search(docs: DataFrame, items: list[tuple[str | None, str]], window: int, before: Column) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast((items, window))

    @F.pandas_udf(OVERLAP)
    def overlap(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        patterns = PatternSet(*shared.value)
        for texts, known in batches:
            earlier = known.to_dict("records") if known["n_words"].notna().any() else [None] * len(texts)
            rows = [patterns.overlap(t, k) for t, k in zip(texts, earlier, strict=True)]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return overlap(F.col("row.text"), before)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 8_000_000) -> DataFrame:
    """The documents as struct ``row`` and what each shares with the benchmark as struct ``overlap``.

    An item's windows are its runs of ``window`` words; a shorter item is one
    window, one without words none. Null texts have no words. Items without an
    id mark words but are not listed; a repeated item counts once. The
    benchmark is searched in blocks of about ``block_bytes`` of text, so what
    each task holds doesn't grow with it; more blocks mean more passes.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    blocks = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + blocks // block_bytes
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(OVERLAP).alias("overlap"))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        found = found.select("row", _search(docs, [tuple(x) for x in part], window, F.col("overlap")).alias("overlap"))
        if k + 1 < blocks:
            found = materialize(found)
    return found


def is_contaminated(overlap: str = "overlap") -> Column:
    """True when at least a twentieth of a document's words, and one at least, lie in benchmark windows."""
    return (F.col(f"{overlap}.n_hit") > 0) & (F.col(f"{overlap}.n_hit") * 20 >= F.col(f"{overlap}.n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted, comma-joined ids) and contaminated."""
    return benchmark_overlap(docs.select("doc_id", "text"), benchmark, window).select(
        "row.doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents that are not contaminated, with the columns of ``docs``."""
    return benchmark_overlap(docs, benchmark, window).where(~is_contaminated()).select("row.*")
