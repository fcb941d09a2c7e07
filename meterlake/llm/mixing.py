"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of documents in a shuffled order. A document's virtual
finish time is the number of words its source has sent up to and including it,
divided by the source's target. Taking documents of all queues by finish time,
until the budget is spent, gives every source its share. Sources that are
smaller than their target are sent again, up to three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import materialize

WEIGHTS = (1, 2, 3)
PASSES = 3
#: Documents of one source that are put in order together.
SLICE_ROWS = 20_000
#: Steps of time in which words are summed to find where the budget ends.
BINS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = PASSES) -> DataFrame:
    """Adds ``target`` to rows of lane, source and source_size, one for each source.

    Sources by name, null last, get the weights in turn and share the total size by
    them. A target stops at ``most`` times the source's size, and the excess is shared
    again by weight until none is above: filling all sources to one level per weight
    gives the same. The table is as small as the list of sources.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("turn", (F.row_number().over(names) - 1) % len(weights))
    weighed = weighed.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1))
    limit = F.col("source_size") * most
    fullest = Window.orderBy(limit / F.col("weight"), "lane")
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levels.withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight"))).drop("turn", "weight", "level")


def _queued(docs: DataFrame, slices: int, seed: int, carried: list[str]) -> DataFrame:
    """lane (the source, never null), slice and turn (the shuffled order), size, and the carried columns as ``row``."""
    turn = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select(
        F.struct(*carried).alias("row") if carried else F.lit(None).alias("row"),
        "source",
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("lane"),
        F.pmod(turn, F.lit(slices)).alias("slice"),
        turn.alias("turn"),
        word_count(F.col("text")).alias("size"),
    )


def _finished(queued: DataFrame, starts: DataFrame) -> DataFrame:
    """Adds ``finishes``, a document's virtual finish time in each pass over its source."""
    order = Window.partitionBy("lane", "slice").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.col("start") + F.sum("size").over(order)
    times = [F.when(F.col("target") > 0, (F.col("sent") + F.col("source_size") * k) / F.col("target")) for k in range(PASSES)]
    return queued.drop("source").join(starts, ["lane", "slice"]).withColumn("sent", sent).withColumn("finishes", F.array(*times))


def _last_finish(queued: DataFrame, starts: DataFrame, budget: int) -> float:
    """The latest finish time up to which all documents together stay within the budget.

    Words are summed in BINS equal steps of time; the step where the budget ends is
    split again until one finish time is left. So the order of all documents is
    followed as far as the cut needs it, and no more than BINS sums are looked at.
    """
    sent = materialize(_finished(queued, starts).select(F.explode("finishes").alias("finish"), "size").where("finish is not null"))
    low, high, used, last = 0.0, 2.0 * PASSES, 0, -1.0
    part = sent
    while True:
        step = F.least(F.floor((F.col("finish") - low) / (high - low) * BINS), F.lit(BINS - 1))
        sums = part.groupBy(step.alias("step")).agg(F.sum("size").alias("size"), F.min("finish").alias("low"), F.max("finish").alias("high"))
        for found in sums.orderBy("step").collect():
            if used + found["size"] > budget:
                break
            used, last = used + found["size"], found["high"]
        else:
            return last
        low, high = found["low"], found["high"]
        if low == high:
            return last
        part = sent.where(F.col("finish").between(low, high))


def mix_sources(docs: DataFrame, carried: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Each document as struct ``row`` with its size in words, source_size, target and copies.

    ``copies`` says how often the mix takes the document, 0 to 3. The order is a
    hash of id and text, so reruns agree and equal rows are interchangeable.
    Sources are spread over slices of about SLICE_ROWS documents whose starts are
    summed first, so a source of any size is worked on by many tasks. Null sources
    are one source; texts without words have size 0 and use no budget, and if no
    document has words none is taken. ``carried`` names the columns to keep in
    ``row``, all by default.
    """
    slices = 1 + docs.count() // SLICE_ROWS
    slim = materialize(_queued(docs, slices, seed, []).drop("row"))
    sums = materialize(slim.groupBy("lane", "slice").agg(F.first("source").alias("source"), F.sum("size").alias("sum")))
    sources = source_targets(sums.groupBy("lane").agg(F.first("source").alias("source"), F.sum("sum").alias("source_size")))
    before = Window.partitionBy("lane").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("lane", "slice", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    starts = materialize(starts.join(sources.drop("source"), "lane"))
    budget = sums.agg(F.sum("sum")).first()[0] or 0
    last = _last_finish(slim, starts, budget)
    mixed = _finished(_queued(docs, slices, seed, docs.columns if carried is None else carried), starts)
    taken = F.size(F.filter("finishes", lambda finish: finish <= last))
    return mixed.select("row", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), taken.alias("copies"))


def mixture_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (its source's) and taken, the words the mix takes with repeats."""
    mixed = mix_sources(docs, ["doc_id"], seed)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, None, seed).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
