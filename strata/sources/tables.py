"""Warehouse tables as versioned Parquet folders with all-or-nothing commits.

Layout under a warehouse root::

    <root>/<namespace>/<table>/v=<n>/part-*.parquet   one folder per write
    <root>/_commits/<n>                                commit marker of write set n

A write set (one or several tables) becomes visible only when its marker is
created, after every table of the set has been written and checked. A job that
fails before that leaves the previous contents in place: readers ignore
uncommitted folders. Snapshot tables (full refresh, upserts) read their newest
committed version; append tables (facts) read the union of all committed versions,
without those that a later write set has replaced (it holds their rows, some of them changed).
There is one writer per warehouse.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources import files

NAMESPACES = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and write mode of one warehouse table."""

    name: str  # "<namespace>.<table>"
    schema: StructType
    mode: str = "snapshot"  # or "append"
    primary_key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()

    @property
    def namespace(self) -> str:
        return self.name.split(".", 1)[0]

    @property
    def table(self) -> str:
        return self.name.split(".", 1)[1]


def _required(column: StructField) -> Column:
    """The column, declared non-nullable; a NULL raises.

    The default after the check is never used, but tells Spark that no NULL remains.
    """
    value = F.col(column.name)
    missing = F.raise_error(F.lit(f"missing value in required column {column.name}")).cast(column.dataType)
    never = F.lit("" if isinstance(column.dataType, StringType) else 0).cast(column.dataType)
    return F.coalesce(F.when(value.isNull(), missing).otherwise(value), never).alias(column.name)


def _version_name(n: int) -> str:
    return f"v={n:08d}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: dict[int, dict] | None = None
        self._open: WriteSet | None = None

    # -- layout -----------------------------------------------------------
    def create_namespaces(self) -> None:
        for ns in NAMESPACES:
            files.mkdirs(self.spark, f"{self.root}/{ns}")
        files.mkdirs(self.spark, f"{self.root}/_commits")
        files.mkdirs(self.spark, f"{self.root}/_attempts")

    def table_path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.namespace}/{spec.table}"

    # -- commit log -------------------------------------------------------
    def commits(self) -> dict[int, dict]:
        if self._commits is None:
            found: dict[int, dict] = {}
            base = f"{self.root}/_commits"
            for name in files.list_names(self.spark, base):
                if name.isdigit():
                    found[int(name)] = json.loads(files.read_text(self.spark, f"{base}/{name}") or "{}")
            self._commits = found
        return self._commits

    def committed_versions(self, spec: TableSpec) -> list[int]:
        """Committed versions of ``spec``, plus the open write set's own version:
        a job reads its own writes before they are committed, nobody else does."""
        notes = dict(self.commits())
        if self._open is not None and spec.name in self._open.written:
            notes[self._open.number] = self._open.notes
        gone = {v for meta in notes.values() for v in meta.get("replaced", {}).get(spec.name, [])}
        visible = set(notes) - gone
        out = []
        for name in files.list_names(self.spark, self.table_path(spec)):
            if name.startswith("v=") and int(name[2:]) in visible:
                out.append(int(name[2:]))
        return sorted(out)

    def begin(self) -> "WriteSet":
        attempts = [int(n) for n in files.list_names(self.spark, f"{self.root}/_attempts") if n.isdigit()]
        number = max(attempts + list(self.commits()) + [0]) + 1
        files.mkdirs(self.spark, f"{self.root}/_attempts/{number:08d}")
        self._open = WriteSet(self, number)
        return self._open

    def required_columns(self, spec: TableSpec) -> set[str]:
        """Columns that a committed migration has made required (see :meth:`WriteSet.require`)."""
        return {c for meta in self.commits().values() for c in meta.get("required", {}).get(spec.name, [])}

    # -- reads ------------------------------------------------------------
    def exists(self, spec: TableSpec) -> bool:
        return bool(self.committed_versions(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        versions = self.committed_versions(spec)
        if not versions:
            return self.spark.createDataFrame([], spec.schema)
        base = self.table_path(spec)
        if spec.mode == "snapshot":
            paths = [f"{base}/{_version_name(versions[-1])}"]
        else:
            paths = [f"{base}/{_version_name(v)}" for v in versions]
        return self.spark.read.schema(spec.schema).parquet(*paths)

    def read_with_version(self, spec: TableSpec, column: str = "_version") -> DataFrame:
        """The rows of ``spec`` and the number of the write set that holds each."""
        if not self.exists(spec):
            return self.read(spec).withColumn(column, F.lit(None).cast("int"))
        version = F.regexp_extract("_metadata.file_path", r"/v=([0-9]+)/[^/]*\z", 1)
        return self.read(spec).select("*", version.cast("int").alias(column))


@dataclass
class WriteSet:
    """Tables written together; visible only after :meth:`commit`."""

    warehouse: Warehouse
    number: int
    written: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def __enter__(self) -> "WriteSet":
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is not None:
            self.abort()

    def abort(self) -> None:
        """Drop the set: its folders stay uncommitted and invisible."""
        if self.warehouse._open is self:
            self.warehouse._open = None

    def write(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Write ``df`` as this set's version of ``spec`` and return it read back.

        A NULL in a column that a migration made required fails the write.
        """
        path = f"{self.warehouse.table_path(spec)}/{_version_name(self.number)}"
        required = self.warehouse.required_columns(spec) | set(self.notes.get("required", {}).get(spec.name, []))
        ordered = df.select(*[_required(f) if f.name in required else f.name for f in spec.schema.fields])
        ordered.write.mode("errorifexists").parquet(path)
        self.written.append(spec.name)
        return self.warehouse.spark.read.schema(spec.schema).parquet(path)

    def adopt(self, spec: TableSpec, path: str) -> None:
        """Move ``path``, a folder of Parquet files written for ``spec``, into this set as its version.

        Nothing is copied or checked again: the caller wrote the rows in the table's schema.
        """
        files.mkdirs(self.warehouse.spark, self.warehouse.table_path(spec))
        files.rename(self.warehouse.spark, path, f"{self.warehouse.table_path(spec)}/{_version_name(self.number)}")
        self.written.append(spec.name)

    def require(self, spec: TableSpec, column: str) -> None:
        """From this set on, every version of ``spec`` declares and keeps ``column`` non-nullable."""
        self.notes.setdefault("required", {}).setdefault(spec.name, []).append(column)

    def replace(self, spec: TableSpec, versions: list[int]) -> None:
        """From the commit on, this set's version of ``spec`` stands for these earlier ones too."""
        self.notes.setdefault("replaced", {})[spec.name] = sorted(versions)

    def scratch(self, name: str) -> str:
        """A folder for this set's intermediate results (never read as a table)."""
        return f"{self.warehouse.root}/_attempts/{self.number:08d}/{name}"

    def note(self, **meta) -> None:
        """Facts about this set recorded with its commit (e.g. the greatest key written)."""
        self.notes.update(meta)

    def commit(self, **meta) -> None:
        payload = json.dumps({"tables": self.written, **self.notes, **meta}, sort_keys=True)
        base = f"{self.warehouse.root}/_commits"
        files.write_text(self.warehouse.spark, f"{base}/{self.number:08d}.tmp", payload)
        files.rename(self.warehouse.spark, f"{base}/{self.number:08d}.tmp", f"{base}/{self.number:08d}")
        self.warehouse.commits()[self.number] = json.loads(payload)
        self.abort()
