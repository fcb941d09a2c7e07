"""I-Match fingerprints over randomised parts of the lexicon.

Terms that are neither too common nor unique make up the lexicon. It is split at
random into many small subsets; a document's fingerprint hashes, for each of SUBSETS
subsets, the sorted distinct terms that it has there. An edit changes only the subsets
that its words fall into, so the share of equal hashes tells how alike two texts are.
One more hash takes in the terms of the whole lexicon, so that every term counts and
only texts with the same terms have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import materialize

SUBSETS = 64
#: A lookup of the lexicon compares a term with up to about this many others.
BUCKET = 8
#: Documents put in order together.
SLICE_ROWS = 5_000
NO_ID = -(1 << 63)


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least: int = 2, share: float = 0.02, common: int = 20) -> tuple[DataFrame, int]:
    """The terms found in at least ``least`` documents and at most this share of them, and the number of buckets they are in.

    In a small corpus, a term may be in ``common`` documents whatever their share.
    Every term is counted by itself. The result has one row with ``buckets``, an array
    that holds a term at the place of its hash modulo the number of buckets.
    """
    most = max(common, int(docs.count() * share))
    counts = docs.where("text is not null").select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    band = materialize(counts.where(F.col("documents").between(least, most)).select("term"))
    size = 1 << (band.count() // BUCKET).bit_length()
    words = band.groupBy(F.pmod("term", F.lit(size)).alias("id")).agg(F.collect_list("term").alias("terms"))
    every = docs.sparkSession.range(size).join(words, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("terms", F.array().cast("array<long>")).alias("terms"))))
    return materialize(every.agg(F.transform(ordered, lambda x: x["terms"]).alias("buckets"))), size


def let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def subset_hashes(own: Column, level: Column) -> Column:
    """One hash for each of the first SUBSETS of 2**level subsets in which there are terms; the lowest bits name the subset.

    Terms are sorted by subset, then hashed together with those before them in the same subset.
    """
    size = F.pow(F.lit(2), level).cast("long")
    placed = F.transform(own, lambda t: F.struct(F.pmod(F.shiftrightunsigned(t, 22), size).alias("subset"), t.alias("term")))
    near = F.array_sort(F.filter(placed, lambda t: t["subset"] < SUBSETS))
    entry = lambda state: F.when(state["subset"] < 0, F.array().cast("array<long>")).otherwise(F.array(F.shiftleft(state["hash"], 6).bitwiseOR(state["subset"])))

    def add(state: Column, t: Column) -> Column:
        same = state["subset"] == t["subset"]
        return F.struct(
            t["subset"].alias("subset"),
            F.xxhash64(F.when(same, state["hash"]).otherwise(0), t["term"]).alias("hash"),
            F.when(same, state["done"]).otherwise(F.concat(state["done"], entry(state))).alias("done"),
        )

    start = F.struct(F.lit(-1).cast("long").alias("subset"), F.lit(0).cast("long").alias("hash"), F.array().cast("array<long>").alias("done"))
    return F.aggregate(near, start, add, lambda state: F.concat(state["done"], entry(state)))


def fingerprint(text: Column, buckets: Column, size: int) -> Column:
    """level, and the hashes of subsets with one 2**level-th of the lexicon (wide) and with half that (fine), each with that of the whole.

    The level follows the number of terms, so that a subset holds about one term of a text of any length.
    Texts without a term in the lexicon, given as ``size`` buckets, use all their terms.
    """

    def known(t: Column) -> Column:
        return F.array_contains(F.element_at(buckets, F.pmod(t, F.lit(size)).cast("int") + 1), t)

    def hashed(own: Column) -> Column:
        level = F.ceil(F.log2(F.size(own) + 1)).cast("int")
        whole = F.array(F.xxhash64(F.sort_array(own)))
        return let(level, lambda n: F.struct(n.alias("level"), F.concat(subset_hashes(own, n), whole).alias("wide"), F.concat(subset_hashes(own, n + 1), whole).alias("fine")))

    return let(terms(text), lambda every: let(let(F.filter(every, known), lambda band: F.when(F.size(band) > 0, band).otherwise(every)), hashed))


def fingerprint_text(fingerprint: Column) -> Column:
    """The level and the lowest 24 bits of each hash in hexadecimal."""
    short = lambda part: F.array_join(F.transform(part, lambda h: F.lpad(F.hex(F.pmod(h, F.lit(1 << 24))), 6, "0")), "")
    return F.lower(F.concat_ws(".", fingerprint["level"], short(fingerprint["wide"]), short(fingerprint["fine"])))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal subset hashes, 0 to 1.

    Texts whose levels are more than one apart, so one has over twice as many terms, have nothing in common.
    """
    share = lambda x, y: F.coalesce(F.size(F.array_intersect(x, y)) / F.nullif(F.greatest(F.size(x), F.size(y)), F.lit(0)), F.lit(0.0))
    apart = a["level"] - b["level"]
    return (
        F.when(a == b, 1.0)
        .when(apart == 0, share(a["wide"], b["wide"]))
        .when(apart == 1, share(a["wide"], b["fine"]))
        .when(apart == -1, share(a["fine"], b["wide"]))
        .otherwise(0.0)
    )


def with_next(rows: DataFrame, order: str, ties: str, columns: list[str]) -> DataFrame:
    """Adds next_<column> from the row after each one by a never-null number; the last row is followed by the first.

    Rows are dealt to ranges of about SLICE_ROWS, and the first rows of a range are
    copied to the end of the one before, so no task needs all rows.
    """
    ranges = 1 + rows.count() // SLICE_ROWS
    cuts = rows.agg(F.min(order), F.percentile_approx(order, [k / ranges for k in range(1, ranges)] or [0.0], 10 * ranges + 1000)).first()
    starts = sorted({cuts[0], *(cuts[1] or [])} - {None})
    if not starts:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns})
    known = F.array(*[F.lit(s).cast("long") for s in starts])
    own = F.size(F.filter(known, lambda s: s <= F.col(order))) - 1
    places = F.when(
        F.element_at(known, own + 1) == F.col(order),
        F.array(F.struct(own.alias("slice"), F.lit(False).alias("copy")), F.struct(F.pmod(own - 1, F.lit(len(starts))).alias("slice"), F.lit(True).alias("copy"))),
    ).otherwise(F.array(F.struct(own.alias("slice"), F.lit(False).alias("copy"))))
    dealt = rows.withColumn("place", F.explode(places)).withColumns({"slice": F.col("place.slice"), "copy": F.col("place.copy")})
    after = Window.partitionBy("slice").orderBy("copy", order, ties)
    return dealt.withColumns({f"next_{c}": F.lead(c).over(after) for c in columns}).where("not copy").drop("place", "slice", "copy")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """One row per document with its fingerprint and how it compares with an edited text and the next document.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. In the edited text, the last half of the characters is
    replaced by the first as many of the next document by doc_id. Null texts count as
    empty, documents without an id come first, equal ids are ordered by text.
    """
    words, size = lexicon(docs)
    # Each select takes the buckets once and all else from plain columns, so Spark puts them in place instead of copying them for every row.
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.select("doc_id", "text", words.scalar().alias("buckets")).select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("number"),
        text.alias("text"),
        F.xxhash64(text).alias("tie"),
        F.char_length(text).alias("n_chars"),
        fingerprint(text, F.col("buckets"), size).alias("own"),
    )
    both = with_next(own, "number", "tie", ["text", "own"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half))
    both = both.withColumn("buckets", words.scalar()).select(
        "doc_id", "n_chars", "own", "next_own", F.sha2(edited.cast("binary"), 256).alias("edited_sha256"), fingerprint(edited, F.col("buckets"), size).alias("other")
    )
    return both.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
