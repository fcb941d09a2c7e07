"""Exact Jaccard join of documents on word n-grams by partitions of the universe.

Two sets of similar size and high Jaccard similarity differ in few elements. If
all possible elements are dealt to one segment more than that, two similar sets
agree in at least one segment. What a set has in a segment is hashed to one
signature, and only sets with a common signature are compared, on all their
elements. So no pair is missed.

The number of segments depends on the band of sizes that two sets lie in. Larger
sets have spare segments, and each set leaves out those that hold the least of
it, as many sets look alike there. Small sets would hold too little in a segment
of their own for each difference. They get half as many segments and, besides
each segment's elements, signatures of these with one element left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterlake.llm.near_dups import components, similar_pairs, text_node
from meterlake.llm.texts import mix
from meterlake.session import materialize

STEP = np.uint64(0x9E3779B97F4A7C15)
#: Largest size in the first band, and how much larger each further band reaches.
FIRST_BAND, BAND_GROWTH = 6, 1.5
#: Signatures that leave out one element are worth their number up to this many a set.
MOST_DELETIONS = 40
#: A signature held by more texts than this is passed on as it is; smaller groups of texts only once a task.
LONG_GROUP = 10_000
#: Cells in which the elements of a set are counted; where two sets' counts differ, the sets do.
SKETCH = 256
#: Up to this many ids of texts (16 MB) are sent to every task to pick texts by; beyond it, texts are shuffled to their ids.
MOST_SENT = 2_000_000
#: Texts of a large group that are compared with as many others at a time.
TILE = 512


def ngram_set(text: str | None, size: int = 4) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words.

    Words are what white space of ASCII separates, with A-Z in lower case. A
    text of fewer words is one run; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total *= STEP
        total += each[k : k + len(total)]
        total ^= total >> np.uint64(32)
    total = np.sort(mix(total))
    return total[np.r_[True, total[1:] != total[:-1]]]


class Partition:
    """Signatures of sets for a join at ``percent`` Jaccard similarity."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def differences(self, sizes: int) -> int:
        """The most elements in which two similar sets differ whose sizes add up to ``sizes``."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Each band that a set has partners in, as its largest size and the largest partner there."""
        partner, top = 100 * size // self.percent, FIRST_BAND
        while top < size:
            top = int(top * BAND_GROWTH)
        yield top, min(top, partner)
        while top < partner:
            top = int(top * BAND_GROWTH)
            yield top, min(top, partner)

    def sign(self, elements: np.ndarray) -> np.ndarray:
        """All signatures of a set of distinct 64-bit hashes."""
        if not len(elements):
            return np.zeros(0, np.int64)
        found = []
        for top, partner in self.bands(len(elements)):
            most = self.differences(2 * top)
            halved = most // 2 + 1
            left_out = 0 < most and top + halved <= MOST_DELETIONS
            segments = halved if left_out else most + 1 + most // 50
            place = ((elements >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            held = np.bincount(place, minlength=segments)
            ends = np.cumsum(held)
            sums = np.r_[np.uint64(0), np.cumsum(mix(elements[order]))]
            sums = sums[ends] - sums[ends - held]
            names = mix(np.arange(segments, dtype=np.uint64) + mix(np.array([top])))
            own = mix(sums + names)
            if left_out:
                found += [own, mix(sums[place] - mix(elements) + names[place])]
            else:
                # Similar sets agree in all but ``differences`` segments, so among the fullest ones of each there is a common one.
                fullest = np.lexsort((own, -held))
                found.append(own[fullest[: self.differences(len(elements) + partner) + 1]])
        return np.concatenate(found).view(np.int64)


def _signatures(texts: DataFrame, partition: Partition, size: int) -> DataFrame:
    """signature and node of every text, n -1, and one row with its number of n-grams as n.

    A task passes over texts that it has just signed.
    """

    def rows(nodes: list[int], found: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
        own = np.array(nodes, np.int64)
        signed = np.repeat(own, list(map(len, found)))
        columns = [np.concatenate([*found, own]), np.r_[signed, own], np.r_[np.full(len(signed), -1, np.int32), np.array(sizes, np.int32)]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["signature", "node", "n"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, found, sizes, held = [], [], [], 0
            for node, text in zip(batch.column("node").to_pylist(), batch.column("text"), strict=True):
                if node in seen:
                    continue
                seen.add(node)
                ngrams = ngram_set(text.as_py(), size)
                nodes.append(node)
                sizes.append(len(ngrams))
                found.append(partition.sign(ngrams))
                held += len(found[-1])
                if held > 500_000:
                    yield rows(nodes, found, sizes)
                    nodes, found, sizes, held = [], [], [], 0
            if nodes:
                yield rows(nodes, found, sizes)
            if len(seen) > 1_000_000:
                seen.clear()

    return texts.mapInArrow(sign, "signature long, node long, n int")


def _groups(signatures: DataFrame) -> DataFrame:
    """bucket and node for texts with a common signature, n -1; equal groups of texts appear once a task.

    The rows with each text's number of n-grams are passed on as they are.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        long_key = None
        while True:
            batch = next(batches, None)
            if batch is not None:
                signed = pc.less(batch.column("n"), 0)
                yield batch.filter(pc.invert(signed)).rename_columns(["bucket", "node", "n"])
                batch = batch.filter(signed)
                keys = np.r_[keys, batch.column("signature").to_numpy()]
                nodes = np.r_[nodes, batch.column("node").to_numpy()]
            if not len(keys):
                if batch is None:
                    return
                continue
            fresh = np.r_[True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])]
            keys, nodes = keys[fresh], nodes[fresh]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            # The last group may go on in the next batch, so it waits unless it is long.
            end = len(keys) if batch is None or len(keys) - starts[-1] > LONG_GROUP else starts[-1]
            sizes = np.diff(np.r_[starts[starts < end], end])
            starts = starts[starts < end]
            if len(starts):
                sums = np.add.reduceat(mix(nodes[:end]), starts)
                streamed = sizes > LONG_GROUP
                streamed |= keys[starts] == long_key if long_key is not None else False
                named = np.where(streamed, keys[starts].view(np.uint64), sums)
                _, first = np.unique(sums, return_index=True)
                new = np.zeros(len(starts), bool)
                new[first] = [int(s) not in seen for s in sums[first]]
                new = new & (sizes > 1) | streamed
                seen.update(map(int, sums[new & ~streamed]))
                if len(seen) > 1_000_000:
                    seen.clear()
                rows = np.repeat(new, sizes)
                if rows.any():
                    columns = [np.repeat(named, sizes)[rows].view(np.int64), nodes[:end][rows], np.full(int(rows.sum()), -1, np.int32)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["bucket", "node", "n"])
                long_key = keys[end - 1] if end == len(keys) and streamed[-1] else None
            if batch is None:
                return
            keys, nodes = keys[end:], nodes[end:]

    dealt = signatures.repartition("signature").sortWithinPartitions("signature", "node")
    return dealt.mapInArrow(group, "bucket long, node long, n int").distinct()


def _sets(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """node, its n-grams and how many of them fall into each of ``SKETCH`` cells, for the texts in ``nodes``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(t, size) for t in batch["text"]]
            sketches = [np.minimum(np.bincount((s % SKETCH).astype(np.int64), minlength=SKETCH), 255).astype(np.uint8).tobytes() for s in sets]
            yield pd.DataFrame({"node": batch["node"], "own": [s.view(np.int64) for s in sets], "sketch": sketches})

    found = texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])
    return found.mapInPandas(cut, "node long, own array<long>, sketch binary")


def _near(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, others: np.ndarray, partition: Partition) -> np.ndarray:
    """How much less two sets may differ than their sketches do, for each pair; below 0 they can't be similar."""
    apart = np.stack([np.abs(other - row).sum(axis=1) for row in one])
    return partition.differences(sizes[:, None] + others) - apart


def _compare(batches: Iterator[pa.RecordBatch], partition: Partition, every: bool) -> Iterator[pa.RecordBatch]:
    """The pairs that :func:`_candidates` looks for, from its members in order of cells."""
    held: list[pa.RecordBatch] = []
    while True:
        batch = next(batches, None)
        table = pa.Table.from_batches([*held, *([batch] if batch is not None else [])]) if held or batch is not None else None
        if table is None or not table.num_rows:
            if batch is None:
                return
            continue
        keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "x", "y")])
        starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        ends = np.r_[starts[1:], table.num_rows]
        if batch is not None:
            held, starts, ends = table.slice(starts[-1]).to_batches(), starts[:-1], ends[:-1]
        node, root, n = (table.column(c).to_numpy() for c in ("node", "root", "n"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        pairs = []
        for start, end in zip(starts, ends, strict=True):
            those, cells = slice(start, end), sketch[start:end].astype(np.int16)
            for at in range(start, end, 64):
                these = slice(at, min(at + 64, end))
                room = _near(cells[at - start : at - start + 64], cells, n[these], n[those], partition)
                room[root[these][:, None] == root[those]] = -1
                if not every:
                    closest = np.zeros_like(room, bool)
                    closest[np.arange(len(room)), room.argmax(axis=1)] = closest[:, 0] = True
                    room[~closest] = -1
                one, other = np.nonzero(room >= 0)
                pairs.append(np.sort(np.stack([node[these][one], node[those][other]]), axis=0))
        if pairs:
            found = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])
        if batch is None:
            return


def _candidates(groups: DataFrame, roots: DataFrame | None, sets: DataFrame, partition: Partition, every: bool) -> DataFrame:
    """Pairs a, b of texts in one group that may be similar and have different roots so far.

    Unless ``every`` pair is asked for, each text names the closest one and the
    first of its group. Large groups are dealt to cells of two tiles, so a task
    never holds more than these.
    """
    known = groups.withColumn("root", F.col("node")) if roots is None else groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = known.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / TILE).alias("tiles"))
    members = known.join(mixed.where("low != high"), "bucket").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    members = members.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    cell = [F.least("tile", "to").alias("x"), F.greatest("tile", "to").alias("y")]
    members = members.select("bucket", *cell, "node", "root").join(sets.select("node", F.size("own").alias("n"), "sketch"), "node")

    dealt = members.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y", "node")
    return dealt.mapInArrow(lambda batches: _compare(batches, partition, every), "a long, b long").distinct()


def linked_texts(docs: DataFrame, percent: int = 85, size: int = 4) -> DataFrame:
    """node, root and n (its number of n-grams) for every distinct text; texts that links connect share a root.

    Groups of texts with a common signature are joined over their closest
    members until that adds no link. Only then is every pair looked at that is
    still apart, so large groups of near copies never give all their pairs.
    """
    partition = Partition(percent)
    texts = docs.select(text_node().alias("node"), "text").where("text is not null")
    found = materialize(_groups(_signatures(texts, partition, size)))
    own, groups = found.where("n >= 0").select("node", "n"), found.where("n < 0").drop("n")
    nodes = groups.select("node").distinct()
    sets = materialize(_sets(texts, F.broadcast(nodes) if nodes.count() <= MOST_SENT else nodes, size))
    links = roots = None
    done = every = False
    while not done:
        pairs = _candidates(groups, roots, sets, partition, every)
        new = materialize(similar_pairs(pairs, sets, percent / 100))
        done, every = every, new.isEmpty()
        if not every:
            links = new if links is None else links.union(new)
            roots = materialize(components(links))
    if roots is None:
        return own.select("node", F.col("node").alias("root"), "n")
    return own.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "n")


def ngram_components(docs: DataFrame, percent: int = 85, size: int = 4) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct n-grams) and component_id.

    Two documents are linked when their sets of ``size``-word n-grams have a
    Jaccard similarity of ``percent`` per cent or more, and component_id is the
    smallest doc_id that links lead to, the document's own included. Documents
    without words, null ones too, are linked with nothing. Documents without an
    id keep their row; where no member has one, component_id is null.
    """
    roots = linked_texts(docs, percent, size)
    own = docs.select("doc_id", text_node().alias("node")).join(roots, "node", "left")
    own = own.select("doc_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("root", "node").alias("root"))
    smallest = own.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return own.join(smallest, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))
