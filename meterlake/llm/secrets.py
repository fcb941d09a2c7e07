"""Secret scans that link the parts of a credential.

Some parts are plain enough to report alone: assigned secrets, access
identifiers, long hexadecimal strings. Others are weak: a bare 40-character key or
an address means nothing by itself. These are reported only when the part that
completes them lies near by in the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts and its least length; the order breaks ties.
PARTS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("key", r"(?<![A-Za-z0-9+/])(?![0-9a-f]{40})[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[A-Za-z0-9._~/-]*)?", 0, 8),
)
KINDS = [part[0] for part in PARTS]
BASE = ("assign", "access", "hex")
#: For weak parts, the kinds of which one has to be near.
COMPLEMENTS = {"key": ("access",), "endpoint": ("access", "assign")}
#: How far apart, in characters, the starts of linked parts may lie.
SCOPE = 300


def _spans(text: Column, rank: int) -> Column:
    """The matches of one kind as structs of start, end and rank (its place in PARTS).

    Spark gives matches and the text between them; adding up their lengths gives positions.
    """
    _, pattern, group, least = PARTS[rank]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), counted.alias("counted"))
    nothing = F.array().cast("array<struct<start:int,end:int,rank:int>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank")))
        fits = F.coalesce(F.char_length(part["counted"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(fits, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def secret_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """doc_id, node (a hash of the text) and sorted ``spans`` (start, end, rank) of documents that have any.

    Weak parts are joined with complementary ones by the interval of ``scope``
    characters around them. Only spans are shuffled, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    every = docs.select("doc_id", F.xxhash64(text).alias("node"), F.concat(*[_spans(text, k) for k in range(len(PARTS))]).alias("spans"))
    spans = every.select("doc_id", "node", F.inline("spans")).distinct()
    near = Window.partitionBy("doc_id", "node").orderBy("start").rangeBetween(-scope, scope)
    linked = F.col("rank").isin([KINDS.index(k) for k in BASE])
    for kind, others in COMPLEMENTS.items():
        complete = F.max(F.col("rank").isin([KINDS.index(k) for k in others])).over(near)
        linked = linked | ((F.col("rank") == KINDS.index(kind)) & complete)
    kept = spans.withColumn("linked", linked).where("linked")
    return kept.groupBy("doc_id", "node").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end"))).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists kind:start:end by start, positions in characters, end exclusive;
    base_sha256 is the digest of the same list without the linked weak parts. Null
    and empty texts have none. Repeated rows give equal rows.
    """
    found = secret_spans(docs).withColumnsRenamed({"doc_id": "id"})
    own = docs.select("doc_id", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("own"))
    both = own.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("node")), "left")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ","), F.lit(""))

    def number(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))), F.lit(0)).cast("long").alias(f"n_{kind}")

    both = both.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,end:int>>")))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE))
    return both.select("doc_id", *map(number, BASE), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
