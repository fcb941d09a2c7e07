"""Line deduplication across documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterlake.llm.texts import BLANKS, text_key
from meterlake.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines at the given positions."""

    def kept(text: str, positions) -> str:
        gone = set(positions)
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)

    return pd.Series([None if p is None else kept(t, p) for t, p in zip(texts, dropped, strict=True)], dtype="object")


def drop_repeated_lines(docs: DataFrame, documents: int = 3, characters: int = 20) -> DataFrame:
    """Each document as struct ``row`` with n_lines, n_dropped and its text without repeated lines, ``kept``.

    Lines whose key has at least ``characters`` characters and occurs in at least
    ``documents`` documents stay only in the document with the largest id. Null
    texts are one empty line. Rows with equal ids count as one document; rows
    without an id don't count as documents but lose repeated lines as well.

    Keys are hashed and counted before they are shuffled, so a line that is in a
    third of all documents costs no task more than another. Only positions of
    dropped lines travel back to the texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("node"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= characters)
    lines = materialize(lines.select("doc_id", "node", "position", text_key(F.col("line")).alias("key")))
    repeated = lines.groupBy("key").agg(F.countDistinct("doc_id").alias("found"), F.max("doc_id").alias("holder"))
    dropped = lines.join(repeated.where(F.col("found") >= documents), "key").where(~F.col("doc_id").eqNullSafe(F.col("holder")))
    dropped = dropped.groupBy(F.col("doc_id").alias("id"), "node").agg(F.collect_set("position").alias("dropped"))
    own = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"), text.alias("text"), F.xxhash64(text).alias("hash"))
    both = own.join(dropped, F.col("own").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("node")), "left")
    cut = _without(F.when(F.col("dropped").isNotNull(), F.col("text")), F.col("dropped"))
    return both.select(
        "row",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.coalesce(cut, "text").alias("kept"),
    )


def line_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and kept_sha256 of the text that stays."""
    kept = drop_repeated_lines(docs.select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
