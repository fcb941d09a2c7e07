"""Raw inputs: a folder of trip Parquet files and the zone lookup CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.schema import ZONE_SCHEMA


def scan_trip_files(spark: SparkSession, folder: str, schema: StructType | None = None, below: bool = False) -> DataFrame:
    """Every row of every ``*.parquet`` file in ``folder`` (local path or any Hadoop URI).

    Files with other endings are ignored. The result is a plain file scan,
    so ``_metadata`` (the row's file) stays available and filters and
    column selections reach the Parquet reader. Passing ``schema`` skips
    footer inference. ``below`` also reads the files of all folders below it.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", below)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def scan_zone_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """The zone lookup from a CSV file with a header row.

    Types are inferred by default (the id reads as int); ``infer=False``
    applies the known lookup schema instead, which saves a pass over the
    file. Quoting follows RFC 4180 (a quote inside a quoted field is
    doubled). Spaces and non-ASCII letters are kept exactly; an empty field is null.
    """
    reader = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
    )
    if infer:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(ZONE_SCHEMA)
    return reader.csv(path)
