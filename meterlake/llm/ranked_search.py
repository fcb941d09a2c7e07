"""Ranked lexical search by MaxScore with bounds for pairs of terms.

Documents are counted once for the terms that queries use. Each task then holds
an index of one block of documents at a time: for every term its documents and
their impacts, and for every pair of the most frequent terms the documents that
hold both, with the highest impact that the two reach together. Two frequent
terms rarely reach their maxima in one document, so a pair's joint maximum is
lower than the sum of both. With these bounds more terms of a query can't lift a
document among the best by themselves, and documents that hold no other term
are never scored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.texts import words_of
from meterlake.session import run_dir

#: Terms of the highest document frequency for which pair lists are made.
PAIRED = 32


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id, n (all its terms with repeats) and, for terms of the vocabulary, their numbers and counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            n, sizes, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                n.append(len(words))
                sizes.append(len(found))
                terms.extend(found)
                counts.extend(found.values())
            offsets = np.cumsum(sizes)
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), _lists(offsets, terms), _lists(offsets, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


class Block:
    """The index of one block of documents."""

    def __init__(self, impacts: np.ndarray, terms: np.ndarray, docs: np.ndarray, size: int, frequent: list[int]) -> None:
        order = np.argsort(terms, kind="stable")
        terms, docs, impacts = terms[order], docs[order], impacts[order]
        starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, np.int64)
        self.size = size
        self.lists = {int(terms[a]): (docs[a:b], impacts[a:b]) for a, b in zip(starts, np.r_[starts[1:], len(terms)], strict=True)}
        self.most = {term: int(impacts.max()) for term, (_, impacts) in self.lists.items()}
        self.pairs: dict[tuple[int, int], tuple[np.ndarray, int]] = {}
        row = np.zeros(size, np.int64)
        for k, term in enumerate(frequent):
            if term not in self.lists:
                continue
            row[:] = 0
            row[self.lists[term][0]] = self.lists[term][1]
            for other in frequent[k + 1 :]:
                if other in self.lists:
                    there, theirs = self.lists[other]
                    both = row[there] > 0
                    joint = (row[there] + theirs)[both]
                    self.pairs[term, other] = there[both], int(joint.max()) if len(joint) else 0

    def groups(self, query: list[int], frequent: list[int]) -> list[tuple[int, list[int], int]]:
        """The query's terms in pairs and singles as (bound, terms, joint maximum), lowest bound first."""
        common = [t for t in frequent if t in query and t in self.lists]
        pairs = list(zip(common[::2], common[1::2], strict=False))
        paired = {t for pair in pairs for t in pair}
        found = [(max(self.pairs[p][1], self.most[p[0]], self.most[p[1]]), list(p), self.pairs[p][1]) for p in pairs]
        return sorted(found + [(self.most[t], [t], 0) for t in query if t in self.lists and t not in paired])

    def search(self, query: list[int], frequent: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score ``least`` or more, and their scores; all others score less."""
        groups = self.groups(query, frequent)
        chosen = np.zeros(self.size, bool)
        below = 0
        for bound, terms, joint in groups:
            # What a document can reach whose highest group is this one, by a term alone or by both.
            for term in terms:
                if below + self.most[term] >= least:
                    chosen[self.lists[term][0]] = True
            if joint and below + joint >= least:
                chosen[self.pairs[terms[0], terms[1]][0]] = True
            below += bound
        docs = np.flatnonzero(chosen)
        scores = np.zeros(self.size, np.int64)
        for _, terms, _ in groups if len(docs) else ():
            for term in terms:
                there, theirs = self.lists[term]
                if len(docs) * 8 < len(there):
                    at = np.minimum(np.searchsorted(there, docs), len(there) - 1)
                    scores[docs] += np.where(there[at] == docs, theirs[at], 0)
                else:
                    scores[there] += theirs
        return docs, scores[docs]


def _search(counted: DataFrame, queries: list[list[int]], weights: np.ndarray, frequent: list[int], documents: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for every query: query, doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights, frequent))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, frequent = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            terms, sizes = batch.column("terms").flatten().to_numpy(), np.diff(batch.column("terms").offsets.to_numpy())
            counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
            docs = np.repeat(np.arange(len(ids)), sizes)
            norm = 100 - 50 + (50 * n * documents) // length
            impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * norm[docs]))
            block = Block(impacts, terms, docs, len(ids), frequent)
            for q, query in enumerate(queries):
                have, scores = best[q]
                found, new = block.search(query, frequent, int(scores[-1]) if len(scores) == k else 1)
                have, scores = np.r_[have, ids[found[new > 0]]], np.r_[scores, new[new > 0]]
                order = np.lexsort((have, -scores))[:k]
                best[q] = have[order], scores[order]
        sizes = [len(ids) for ids, _ in best]
        columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*best, strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return counted.where("doc_id is not null").mapInArrow(search, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 4_000_000) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id and score.

    Terms are lower-cased runs of letters, digits and non-ASCII characters; a
    rare term weighs more, repeats count less and less, and long documents are
    toned down. All arithmetic but the logarithm is in whole numbers, so results
    don't depend on how rows are dealt. Equal scores go by ascending doc_id.

    Null and empty texts have no terms. An item none of whose terms occur has no
    row. Items with equal ids are one item with the terms of all. Documents
    without an id count in the statistics but aren't listed; repeated ones are
    listed as often as they occur. Items are taken in blocks of about
    ``block_bytes`` of text, each with one pass over the documents, so what a
    task holds grows with neither table.
    """
    spark = docs.sparkSession
    known = items.select("item_id", "text").where("text is not null")
    blocks = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = []
    for block in range(blocks):
        terms: dict = defaultdict(set)
        for item, text in known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms[item].update(words_of(text))
        vocabulary = {word: number for number, word in enumerate(sorted(set(chain(*terms.values()))))}
        path = run_dir(spark, "terms")
        count_terms(docs, vocabulary).write.parquet(path)
        counted = spark.read.parquet(path)
        documents, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))]
        frequent = sorted(held, key=lambda t: (-held[t], t))[:PAIRED]
        queries = [sorted(vocabulary[word] for word in words) for words in terms.values()]
        best = _search(counted, queries, np.array(weights, np.int64), frequent, documents, max(length or 0, 1), k)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(terms)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)
