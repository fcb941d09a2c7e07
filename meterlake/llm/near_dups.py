"""Near-duplicate detection with DartMinHash signatures.

Every shingle owns a strip as wide as its weight. Hashed darts fall on the strip
at random heights, the same ones in every document that has the shingle, and a
document looks at the darts below a height that suits its total weight. Each
dart belongs to one coordinate of the signature; the lowest one there is kept.
So a long document costs hardly more than one look at each shingle, and two
signatures agree in a coordinate with a chance equal to the weighted Jaccard
similarity of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterlake.llm.texts import mix, words_of
from meterlake.session import materialize

STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; a shorter text is one run, one without words none."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total * STEP + each[k : k + len(total)])
    return np.unique(total)


def _uniform(values: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from evenly spread 64-bit integers."""
    return ((values >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


class DartMinHash:
    """Signatures of ``size`` coordinates for weighted sets."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.darts = size * (math.log(size) + 3)

    def _throw(self, cell: np.ndarray, width: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The darts of each strip cell below ``height``: cell number, height, hash."""
        alive, reached, thrown = np.arange(len(cell)), np.zeros(len(cell)), 0
        found = []
        while len(alive):
            many = int(width.max() * height / 2) + 2
            dart = mix(cell[alive, None] + np.arange(thrown + 1, thrown + many + 1, dtype=np.uint64) * STEP)
            heights = reached[:, None] + np.cumsum(-np.log(_uniform(dart)) / width[alive, None], axis=1)
            row, column = np.nonzero(heights < height)
            found.append((alive[row], heights[row, column], dart[row, column]))
            more = heights[:, -1] < height
            alive, reached, thrown = alive[more], heights[more, -1], thrown + many
        at, heights, dart = zip(*found, strict=True)
        return np.concatenate(at), np.concatenate(heights), np.concatenate(dart)

    def sign(self, elements: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """The signature of distinct elements (64-bit hashes), each of weight 1 unless given."""
        weights = np.ones(len(elements)) if weights is None else np.asarray(weights, float)
        elements, weights = elements[weights > 0], weights[weights > 0]
        if not len(elements):
            return np.zeros(0, np.uint64)
        # Strips are cut at the powers of two, so that all documents see the same cells.
        top = np.maximum(0, np.ceil(np.log2(weights))).astype(np.int64)
        owner = np.repeat(np.arange(len(elements)), top + 1)
        level = np.arange(len(owner)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
        low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
        width = np.where(level == 0, 1.0, low)
        cell = mix(elements[owner] + level.astype(np.uint64))
        height = self.darts / weights.sum()
        while True:
            at, heights, dart = self._throw(cell, width, height)
            inside = low[at] + width[at] * _uniform(mix(dart + np.uint64(1))) <= weights[owner[at]]
            order = np.argsort(heights[inside])[::-1]
            dart = dart[inside][order]
            coordinate = (mix(dart + np.uint64(2)) % np.uint64(self.size)).astype(np.int64)
            if np.bincount(coordinate, minlength=self.size).all():
                signature = np.zeros(self.size, np.uint64)
                signature[coordinate] = dart  # the lowest dart comes last and stays
                return signature
            height *= 2


def bucket_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of coordinates."""
    total = np.arange(bands if len(signature) else 0, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T if len(signature) else ():
        total = mix(total * STEP + column)
    return total.view(np.int64)


#: 24 bands of 6 coordinates: two texts of similarity 0.8 share a bucket with a chance above 0.999.
BANDS, ROWS = 24, 6
#: Buckets up to this size compare each member with each; larger ones go by leaders first.
SMALL = 16
#: Members of a large bucket that one task compares with others at a time.
TILE = 512


def _buckets(docs: DataFrame, size: int) -> DataFrame:
    """One row per text and bucket: node, n (its shingles), bucket."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = DartMinHash(BANDS * ROWS)
        for batch in batches:
            sets = [shingles(text, size) for text in batch["text"]]
            keys = [bucket_keys(hasher.sign(s), BANDS) for s in sets]
            yield pd.DataFrame({"node": batch["node"], "n": list(map(len, sets)), "buckets": keys})

    found = docs.mapInPandas(signed, "node long, n int, buckets array<long>")
    return found.select("node", "n", F.explode("buckets").alias("bucket")).distinct()


def _shingle_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """node and its shingles, as 32-bit hashes, for the texts in ``nodes``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "own": [np.unique(shingles(t, size).astype(np.uint32)).view(np.int32) for t in batch["text"]]})

    return docs.join(nodes, "node", "left_semi").mapInPandas(cut, "node long, own array<int>").dropDuplicates(["node"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least this Jaccard similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("own").alias("own_a"))
    right = sets.select(F.col("node").alias("b"), F.col("own").alias("own_b"))
    shared = F.size(F.array_intersect("own_a", "own_b"))
    union = F.size("own_a") + F.size("own_b") - F.col("shared")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "own_a", "own_b", shared.alias("shared"))
    return both.where(F.col("shared") >= union * similarity).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that links (a, b) lead to, for every node with a link.

    Nodes are hung below the smallest neighbour in alternate steps towards larger and
    smaller neighbours until nothing changes; each step is a grouped minimum and a join.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(low, "a")
        edges = hung.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", F.col("low").alias("b")))
        edges = materialize(edges.distinct())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _across(buckets: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between members of one large bucket that have different roots so far.

    Members outside the bucket's largest class are compared with all members. Both
    sides are dealt to tiles, so a task holds two tiles whatever the bucket's size,
    and only links leave it.
    """
    members = buckets.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    classes = members.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    main = classes.groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("all")).where("main.size < all")
    main = main.select("bucket", F.col("main.root").alias("main"), F.ceil(F.col("all") / TILE).alias("tiles"), F.ceil((F.col("all") - F.col("main.size")) / TILE).alias("rest"))
    members = members.join(main, "bucket").join(sets, "node")
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    every = members.withColumns({"x": F.explode(F.sequence(F.lit(0).cast("long"), F.col("rest") - 1)), "y": tile, "outside": F.lit(False)})
    outside = members.where("root != main").withColumns({"x": F.pmod(F.xxhash64("node"), F.col("rest")), "y": F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)), "outside": F.lit(True)})

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        rest, group = group[group["outside"]], group[~group["outside"]]
        links = []
        if len(group):
            sizes = group["own"].map(len).to_numpy()
            flat, starts = np.concatenate(group["own"].to_numpy()), np.cumsum(sizes) - sizes
            nodes, roots = group["node"].to_numpy(), group["root"].to_numpy()
            for node, root, own in zip(rest["node"], rest["root"], rest["own"], strict=True):
                shared = np.add.reduceat(np.isin(flat, own).astype(np.int64), starts)
                near = (shared >= similarity * (sizes + len(own) - shared)) & (roots != root)
                links += [(node, other) for other in nodes[near][np.unique(roots[near], return_index=True)[1]]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    columns = ["bucket", "x", "y", "outside", "node", "root", "own"]
    return every.select(columns).union(outside.select(columns)).groupBy("bucket", "x", "y").applyInPandas(compared, "a long, b long")


def text_node(text: str = "text"):
    """The 64-bit hash that stands for a text; null counts as empty. Among ten billion texts about three pairs collide."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def near_duplicate_roots(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """node and root for every distinct text that has a near duplicate.

    Texts are linked when the sets of their ``size``-word shingles have a Jaccard
    similarity of ``similarity`` or more; linked texts, also over others, share a
    root. Candidates come from signature buckets, every candidate link is checked
    on the full shingle sets, and copies of a text are looked at once.
    """
    texts = docs.select(text_node().alias("node"), "text").where("text is not null")
    buckets = materialize(_buckets(texts, size))
    member = F.struct(F.xxhash64("bucket", "node"), "node", "n")
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.min(member).alias("leader")).where("size > 1")
    shared = materialize(buckets.join(sizes, "bucket"))
    small, large = shared.where(F.col("size") <= SMALL), shared.where(F.col("size") > SMALL)
    other = small.select("bucket", F.col("node").alias("b"), F.col("n").alias("n_b"))
    pairs = small.join(other, "bucket").where("node < b").select(F.col("node").alias("a"), "b", "n", "n_b")
    led = large.select("node", F.col("leader.node").alias("b"), "n", F.col("leader.n").alias("n_b")).where("node != b")
    pairs = pairs.union(led).where(F.least("n", "n_b") >= F.greatest("n", "n_b") * similarity)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sets = materialize(_shingle_sets(texts, shared.select("node").distinct(), size))
    links = materialize(similar_pairs(pairs, sets, similarity))
    roots = components(links)
    if large.isEmpty():
        return roots
    more = materialize(_across(large.select("bucket", "node"), roots, sets, similarity))
    return roots if more.isEmpty() else components(links.union(more))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class), class_size and is_kept.

    A class holds exact copies and near duplicates, and documents joined over
    others. Null texts count as empty, and texts without words are alike only
    when equal. ``is_kept`` marks the document with the smallest id, one of a
    class unless whole rows are repeated. Documents without an id keep their
    row; a class of only such has a null class_id. Other columns are ignored.
    """
    roots = near_duplicate_roots(docs, similarity, size)
    own = docs.select("doc_id", text_node().alias("node")).join(roots, "node", "left")
    own = own.select("doc_id", "node", F.coalesce("root", "node").alias("root"))
    first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "node")
    classes = own.groupBy("root").agg(F.min(first).alias("first"), F.count("*").alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("node") == F.col("first.node"))
    return own.join(classes, "root").select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size", kept.alias("is_kept"), "node")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """One document of each class of near duplicates, all others as they are, with the columns of ``docs``."""
    classes = near_duplicate_classes(docs, similarity, size).where("is_kept")
    kept = materialize(classes.groupBy(F.col("doc_id").alias("id"), "node").agg(F.count("*").alias("times")))
    own = docs.select(F.struct("*").alias("row"), text_node().alias("own"))
    found = own.join(kept, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("node")))
    repeated = found.where("times > 1").dropDuplicates(["id", "node"])
    return found.where("times = 1").select("row.*").union(repeated.select("row.*"))
