"""Trip files delivered to a folder, loaded into bronze once per delivery.

A delivery is a file with its time and size. A file that returns under its old
name with other contents is a new delivery, and bronze keeps both;
:func:`current_trips` leaves out the deliveries that a later one replaced.
The list of loaded files is a table of the lake and is published together with
their rows, so a stopped run loses and repeats nothing, and restoring an
earlier run also forgets the files that were loaded since.

Files may differ: columns are matched by name whatever their case, a column
that a file lacks is null on its rows, and values are converted only when
nothing of them is lost. Otherwise the run fails and loads nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, NumericType, StructField, StructType

from meterlake.operators.audit import RunStamp, audit_stamp
from meterlake.schema import AUDIT_COLUMNS, BRONZE_TRIPS, LOADED_FILES, RAW_TRIP_SCHEMA
from meterlake.sources.lake import Lake, Stored

#: The delivery that a bronze row came with.
DELIVERY = "_delivery"


def _delivery() -> Column:
    """A 64-bit number that stands for a row's file as it was delivered."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, modified, size and delivery number of every Parquet file below ``folder``; no file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    return files.load(folder).select(
        "path", F.col("modificationTime").alias("modified"), F.col("length").alias("size"), _delivery().alias(DELIVERY)
    )


def _literal(path: str) -> str:
    """The path with characters that a file pattern would interpret escaped."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _alike(spark: SparkSession, paths: Sequence[str]) -> list[tuple[StructType, Sequence[str]]]:
    """The files in groups whose columns have the same types, each with all columns of its files.

    Spark merges the footers of a whole group at once. Only where types differ
    is a group halved, so files whose layout changed a few times in the order
    of their names take a few more passes, not one for each file.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(*map(_literal, paths))
        return [(merged.schema, paths)]
    except (PySparkException, Py4JJavaError):
        if len(paths) == 1:
            raise
        half = len(paths) // 2
        return _alike(spark, paths[:half]) + _alike(spark, paths[half:])


def unchanged_cast(name: str, have: DataType, want: DataType) -> Column:
    """Column ``name`` as type ``want``; a value that the type can't hold exactly is an error, not altered."""
    value = F.col(f"`{name}`")
    if have == want:
        return value
    cast = value.try_cast(want)
    lost = value.isNotNull() & ~cast.try_cast(have).eqNullSafe(value)
    why = F.concat(F.lit(f"column {name} can't hold "), value.cast("string"), F.lit(f" as {want.simpleString()}, from file "), F.col("source_file"))
    return F.when(lost, F.raise_error(why)).otherwise(cast)


def _common(groups: Sequence[StructType], stored: StructType | None, known: StructType) -> StructType:
    """The known columns, then any others by name in lower case.

    Other numbers are stored as double whatever their type, so the order in
    which files arrive never decides a column's type.
    """
    own = {f.name.lower() for f in known.fields}
    others: dict[str, DataType] = {f.name: f.dataType for f in stored.fields} if stored else {}
    for field in (f for group in groups for f in group.fields):
        others.setdefault(field.name.lower(), DoubleType() if isinstance(field.dataType, NumericType) else field.dataType)
    skipped = own | {DELIVERY, *AUDIT_COLUMNS}
    return StructType(known.fields + [StructField(n, others[n]) for n in sorted(others) if n.lower() not in skipped])


def _conformed(rows: DataFrame, have: StructType, want: StructType) -> DataFrame:
    """Stamped rows with exactly the wanted columns, then the lineage columns and the delivery."""
    at = {f.name.lower(): f for f in have.fields}
    columns = [
        (unchanged_cast(at[f.name.lower()].name, at[f.name.lower()].dataType, f.dataType) if f.name.lower() in at else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in want.fields
    ]
    return rows.select(*columns, *AUDIT_COLUMNS, DELIVERY)


def load_trip_files(
    spark: SparkSession,
    lake: Lake,
    folder: str,
    stamp: RunStamp | None = None,
    known: StructType = RAW_TRIP_SCHEMA,
    replace: bool = False,
) -> int:
    """Add every delivery below ``folder`` that bronze doesn't hold yet and return the rows added.

    A folder that is missing or holds no new Parquet file adds nothing. With
    ``replace`` bronze afterwards holds the files present and nothing else.
    The rows of a run share its stamp.
    """
    stamp = stamp or RunStamp()
    old = None if replace else lake.stored(*BRONZE_TRIPS)
    log = None if replace else lake.stored(*LOADED_FILES)
    try:
        new = delivered_files(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or replace:
            raise
        return 0
    if log is not None:
        new = new.join(lake.read(*LOADED_FILES, technical=True), DELIVERY, "left_anti")
    # The names of new files go through Spark's driver, as in any scan of them.
    new = new.withColumns({"batch_id": F.lit(stamp.batch_id), "load": F.lit(len(log.folders) if log else 0)})
    found = new.orderBy("path").collect()
    if not found and not replace:
        return 0
    groups = _alike(spark, [row.path for row in found]) if found else []
    want = _common([schema for schema, _ in groups], old.schema if old else None, known)
    rows = _conformed(audit_stamp(spark.createDataFrame([], known), stamp, "").withColumn(DELIVERY, F.lit(0).cast("bigint")), known, want)
    for number, (schema, paths) in enumerate(groups):
        read = spark.read.schema(schema).parquet(*map(_literal, paths))
        part = _conformed(audit_stamp(read, stamp).withColumn(DELIVERY, _delivery()), schema, want)
        rows = part if number == 0 else rows.union(part)
    trips, added = lake.fill(rows, *BRONZE_TRIPS)
    files, _ = lake.fill(spark.createDataFrame(found, new.schema).coalesce(1), *LOADED_FILES)
    lake.publish(
        {
            BRONZE_TRIPS: Stored(trips.schema, (old.folders if old else ()) + trips.folders),
            LOADED_FILES: Stored(files.schema, (log.folders if log else ()) + files.folders),
        }
    )
    return added


def current_trips(lake: Lake) -> DataFrame:
    """Bronze trips of each file's latest delivery, with the columns of the bronze table."""
    if not lake.exists(*LOADED_FILES):
        return lake.read(*BRONZE_TRIPS)
    files = lake.read(*LOADED_FILES, technical=True)
    latest = files.groupBy("path").agg(F.max_by(DELIVERY, "load").alias("latest"))
    replaced = files.join(latest, "path").where(F.col(DELIVERY) != F.col("latest")).select(DELIVERY)
    if replaced.isEmpty():
        return lake.read(*BRONZE_TRIPS)
    return lake.read(*BRONZE_TRIPS, technical=True).join(replaced, DELIVERY, "left_anti").drop(DELIVERY)
