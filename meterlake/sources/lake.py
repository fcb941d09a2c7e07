"""The layered lake: every table read and written by (layer, name) under one root.

A write never touches the rows that readers see. It fills a new folder beside
the old ones and then adds one small state file, which names the folders that
make up each table. A write that is stopped leaves the table as it was, a plan
may overwrite a table that it reads, and the state after each marked run stays
readable and can be restored (:meth:`Lake.restore`).

A lake takes one writer at a time and any number of readers. The library never
deletes older folders; :meth:`Lake.unused_folders` lists those that only older
runs need, for the operator to remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: State files per folder, so that finding the newest one lists few names however old the lake is.
STATES_PER_FOLDER = 100


class SchemaMismatchError(ValueError):
    """An appended batch does not have the stored table's columns and types."""


class StreamedTableError(ValueError):
    """A table written by a file stream takes new rows from that stream only."""


class UnknownRunError(KeyError):
    """No finished run of this lake has that batch id."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@dataclass(frozen=True)
class Stored:
    """What makes up a table: its columns and the folders that hold its rows, relative to the root."""

    schema: StructType
    folders: tuple[str, ...]


@dataclass(frozen=True)
class Lake:
    """A lake root (local path or object-store URI) and its storage format."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, layer: str, name: str) -> str:
        """``<root>/<layer>/<name>``, where a table that a file stream writes lies."""
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    # --- states -----------------------------------------------------------------

    def _hadoop(self, relative: str):
        """The path below the root and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{relative}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, relative: str) -> bool:
        path, files = self._hadoop(relative)
        return files.exists(path)

    def _names(self, pattern: str) -> list[str]:
        """Paths below ``_states`` that fit the pattern, in order of time."""
        path, files = self._hadoop(f"_states/{pattern}")
        found = files.globStatus(path) or []
        return sorted(status.getPath().toString().rsplit("/_states/", 1)[1] for status in found)

    def _load(self, name: str) -> dict[str, Stored] | None:
        """The state in one file, or None if its writer was stopped before the end."""
        path, files = self._hadoop(f"_states/{name}")
        stream = files.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            tables = json.loads(text)
        except json.JSONDecodeError:
            return None
        return {table: Stored(StructType.fromJson(at["schema"]), tuple(at["folders"])) for table, at in tables.items()}

    def _newest(self) -> tuple[int, dict[str, Stored]]:
        """The number of the last state file and the last complete state."""
        last = 0
        for folder in reversed(self._names("*")):
            for name in reversed(self._names(f"{folder}/*.json")):
                last = last or int(name.split("/")[1].split(".")[0])
                if (state := self._load(name)) is not None:
                    return last, state
        return last, {}

    def _state_of(self, run: str) -> dict[str, Stored]:
        name = quote(run, safe="")
        for found in reversed([n for n in self._names("*/*.json") if n.split(".", 1)[1] == f"{name}.json"]):
            if (state := self._load(found)) is not None:
                return state
        raise UnknownRunError(run)

    def publish(self, changes: dict[tuple[str, str], Stored | None], run: str | None = None) -> None:
        """Make the changed tables visible together; None removes one. ``run`` names the state for later."""
        last, tables = self._newest()
        for (layer, name), stored in changes.items():
            tables.pop(f"{layer}/{name}", None)
            if stored is not None:
                tables[f"{layer}/{name}"] = stored
        text = json.dumps({t: {"schema": s.schema.jsonValue(), "folders": s.folders} for t, s in tables.items()})
        number = last + 1
        tag = f".{quote(run, safe='')}" if run else ""
        path, files = self._hadoop(f"_states/{number // STATES_PER_FOLDER:08d}/{number:010d}{tag}.json")
        out = files.create(path, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def mark_run(self, run: str) -> None:
        """Keep the present state of all tables under the run's batch id."""
        self.publish({}, run)

    def runs(self) -> list[str]:
        """Batch ids of the marked runs, oldest first."""
        return [unquote(name.split(".", 1)[1].removesuffix(".json")) for name in self._names("*/*.*.json")]

    def restore(self, run: str, tables: Iterable[tuple[str, str]]) -> None:
        """Return the tables together to what they were after ``run``; one that did not exist then is gone.

        An unknown run raises :class:`UnknownRunError` and changes nothing.
        No row is copied, and the runs since then stay restorable.
        """
        then = self._state_of(run)
        self.publish({table: then.get("/".join(table)) for table in tables})

    def unused_folders(self, keep: int = 2) -> list[str]:
        """Folders that neither the present state nor one of the ``keep`` latest runs needs, as full paths."""
        if keep < 1:
            raise ValueError("at least one run has to stay restorable")
        kept = [self._newest()[1], *map(self._state_of, self.runs()[-keep:])]
        used = {folder for state in kept for stored in state.values() for folder in stored.folders}
        every = {f for n in self._names("*/*.json") for stored in (self._load(n) or {}).values() for f in stored.folders}
        return [f"{self.root.rstrip('/')}/{folder}" for folder in sorted(every - used)]

    # --- reading ----------------------------------------------------------------

    def stored(self, layer: str, name: str, run: str | None = None) -> Stored | None:
        """What makes up the table now or after an earlier run, or None when there is no such table."""
        tables = self._state_of(run) if run else self._newest()[1]
        if found := tables.get(f"{layer}/{name}"):
            return found
        if run or not self._exists(f"{layer}/{name}"):
            return None
        return Stored(self.spark.read.format(self.fmt).load(self.path(layer, name)).schema, (f"{layer}/{name}",))

    def read(self, layer: str, name: str, run: str | None = None, technical: bool = False) -> DataFrame:
        """The table's rows as last written, or as they stood after an earlier run; a missing table raises.

        Columns whose names start with an underscore are left out unless ``technical``.
        """
        stored = self.stored(layer, name, run)
        if stored is None:
            return self.spark.read.format(self.fmt).load(self.path(layer, name))
        found = self.spark.read.format(self.fmt).schema(stored.schema)
        rows = found.load([f"{self.root.rstrip('/')}/{folder}" for folder in stored.folders])
        return rows.select(*[F.col(f"`{c}`") for c in stored.schema.names if technical or not c.startswith("_")])

    def schema(self, layer: str, name: str) -> StructType | None:
        """The stored schema, or None when the table does not exist."""
        stored = self.stored(layer, name)
        return stored.schema if stored else None

    def exists(self, layer: str, name: str) -> bool:
        """True when the table has been written."""
        return self.stored(layer, name) is not None

    def is_streamed(self, layer: str, name: str) -> bool:
        """True when a file stream wrote the table; readers then see only the files in its log."""
        return self._exists(f"{layer}/{name}/_spark_metadata")

    # --- writing ----------------------------------------------------------------

    def _write(self, df: DataFrame, folder: str, mode: str = "errorifexists") -> int:
        obs = Observation(f"rows_{uuid.uuid4().hex[:12]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.format(self.fmt).mode(mode).save(f"{self.root.rstrip('/')}/{folder}")
        return int(obs.get.get("rows", 0) or 0)

    def fill(self, df: DataFrame, layer: str, name: str) -> tuple[Stored, int]:
        """Write ``df`` to a new folder that no reader sees before :meth:`publish`; also returns its rows."""
        folder = f"{layer}/{name}-{uuid.uuid4().hex[:12]}"
        rows = self._write(df, folder)
        return Stored(df.schema, (folder,)), rows

    def overwrite(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace the table by ``df`` and return the rows written, repeats included.

        An empty ``df`` still replaces the table, leaving it empty with its
        schema. Until the last row is written readers see the old table.
        """
        filled, rows = self.fill(df, layer, name)
        self.publish({(layer, name): filled})
        return rows

    def append(self, df: DataFrame, layer: str, name: str, check_schema: bool = True, in_place: bool = False) -> int:
        """Add ``df`` to the table and return the rows written; a missing table is created.

        With ``check_schema`` a batch whose column names, order or types
        differ from the stored table is refused before anything is written,
        and so is any batch for a table that a file stream writes. Without it
        new columns are added, null on older rows. ``in_place`` adds the rows
        to the newest folder, for logs that take many small batches and are
        never restored.
        """
        if self.is_streamed(layer, name):
            raise StreamedTableError(f"{layer}/{name} is written by a file stream; readers would not see appended rows")
        stored = self.stored(layer, name)
        if stored is None:
            return self.overwrite(df, layer, name)
        if check_schema and _shape(stored.schema) != _shape(df.schema):
            raise SchemaMismatchError(f"{layer}/{name}: stored {_shape(stored.schema)} but batch has {_shape(df.schema)}")
        if in_place:
            return self._write(df, stored.folders[-1], "append")
        filled, rows = self.fill(df, layer, name)
        added = [field for field in df.schema.fields if field.name not in stored.schema.names]
        self.publish({(layer, name): Stored(StructType(stored.schema.fields + added), stored.folders + filled.folders)})
        return rows

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite") -> int:
        """Overwrite or checked append, by ``mode``."""
        if mode == "overwrite":
            return self.overwrite(df, layer, name)
        if mode == "append":
            return self.append(df, layer, name)
        raise ValueError(f"unknown write mode {mode!r}")


def written(spark: SparkSession, counts: Sequence[tuple[str, int]]) -> DataFrame:
    """A ``table_name, rows_written`` report of the writes a job made."""
    return spark.createDataFrame(list(counts), "table_name string, rows_written bigint")
