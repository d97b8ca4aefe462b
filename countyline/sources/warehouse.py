"""Warehouse tables kept as versioned Parquet folders with commit records.

Every write of a table goes to a new folder; nothing is ever overwritten in place.  A commit
is a small record, written last, that names the folder of every table; readers use the newest
commit.  A run that fails before its commit leaves the previous tables whole, and the tables
of one commit always come from the same run.  One writer at a time is assumed.

Layout under the root::

    <namespace>/<table>/v-<id>/          one folder per table version or appended part
    _commits/commit=<n>/                 rows (table, path, lake_version) of commit n

A table's ``path`` in a commit is a comma-separated list of folders, so an append adds a
folder holding only the new rows instead of copying the table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from countyline.schemas import (
    DAILY_FACT_SCHEMA,
    DATE_DIM_SCHEMA,
    LOCATION_DIM_SCHEMA,
    STATE_REPORT_SCHEMA,
)

NAMESPACES = ["staging", "dw", "report"]

TABLES: dict[str, StructType] = {
    "staging.location_dim": LOCATION_DIM_SCHEMA,
    "staging.date_dim": DATE_DIM_SCHEMA,
    "staging.daily_fact": DAILY_FACT_SCHEMA,
    "dw.location_dim": LOCATION_DIM_SCHEMA,
    "dw.date_dim": DATE_DIM_SCHEMA,
    "dw.daily_fact": DAILY_FACT_SCHEMA,
    "report.state_daily_new": STATE_REPORT_SCHEMA,
}

_COMMIT_SCHEMA = StructType(
    [
        StructField("table", StringType()),
        StructField("path", StringType()),
        StructField("lake_version", StringType()),
    ]
)


class Warehouse:
    """The warehouse tables under one root folder: the seven of ``TABLES`` unless others are given."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StructType] = TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self._pending: dict[str, list[str]] = {}
        self._newest: tuple[int, dict[str, list[str]], str | None] | None = None

    # -- reading ---------------------------------------------------------------------------

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _latest(self) -> tuple[int, dict[str, list[str]], str | None]:
        """The newest commit, read once and then kept (this object is the only writer)."""
        if self._newest is None:
            self._newest = self._read_latest()
        return self._newest

    def _read_latest(self) -> tuple[int, dict[str, list[str]], str | None]:
        commits = self._commits()
        if commits is None:
            return -1, {}, None
        last = commits.agg(F.max("commit")).first()[0]
        rows = commits.where(F.col("commit") == last).collect()
        tables = {r["table"]: r["path"].split(",") for r in rows}
        return last, tables, rows[0]["lake_version"] if rows else None

    def current(self) -> dict[str, list[str]]:
        """Table name to its folders in the newest commit (empty before the first)."""
        return self._latest()[1]

    def next_commit(self) -> int:
        """The number that this run's commit will have."""
        return self._latest()[0] + 1

    def committed_lake_version(self) -> str | None:
        """The lake's version (``sources.lake.lake_version``) that the newest commit was made from."""
        return self._latest()[2]

    def paths(self, table: str) -> list[str]:
        """The folders a read of ``table`` uses: this run's pending version, else committed."""
        if table in self._pending:
            return self._pending[table]
        committed = self.current()
        if table not in committed:
            raise KeyError(f"{table} does not exist; call create_if_absent first")
        return committed[table]

    def read(self, table: str) -> DataFrame:
        """The table's rows as this run sees them."""
        return self.spark.read.schema(self.tables[table]).parquet(*self.paths(table))

    def register_views(self) -> list[str]:
        """Expose each table's committed rows to SQL as a temporary view ``<ns>_<table>``."""
        names = []
        for table in self.current():
            view = table.replace(".", "_")
            self.read(table).createOrReplaceTempView(view)
            names.append(view)
        return names

    def publish_names(self) -> None:
        """Let SQL users read each table's committed rows by its qualified name.

        Creates the three namespaces and a catalog view such as ``report.state_daily_new`` per
        table, over the folders of the newest commit.
        """
        for namespace in NAMESPACES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        for table, folders in self.current().items():
            columns = ", ".join(self.tables[table].fieldNames())
            rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{folder}`" for folder in folders)
            self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS {rows}")

    # -- writing ---------------------------------------------------------------------------

    def create_if_absent(self) -> None:
        """Create the three namespaces and all tables, empty, unless a commit exists."""
        if self.current():
            return
        for table in self.tables:
            self.clear(table)
        self.commit(None)

    def _write_folder(self, table: str, rows: DataFrame) -> str:
        ns, name = table.split(".")
        folder = f"{self.root}/{ns}/{name}/v-{uuid.uuid4().hex[:12]}"
        rows.select(*self.tables[table].fieldNames()).write.mode("errorifexists").parquet(folder)
        return folder

    def write(self, table: str, rows: DataFrame) -> str:
        """Write a new version of ``table``; it becomes visible at the next commit."""
        folder = self._write_folder(table, rows)
        self._pending[table] = [folder]
        return folder

    def append(self, table: str, rows: DataFrame, by_position: bool = False) -> str:
        """Add ``rows`` to ``table`` in a new folder; existing folders are not touched.

        With ``by_position`` the columns of ``rows`` are taken in order, whatever their names
        (an insert of a query result such as ``total_new_cases`` into ``new_cases``).
        """
        if by_position:
            rows = rows.toDF(*self.tables[table].fieldNames())
        base = self.paths(table)
        folder = self._write_folder(table, rows)
        self._pending[table] = [*base, folder]
        return folder

    def compact(self, table: str) -> str:
        """Rewrite a table made of many appended folders as one new version."""
        return self.write(table, self.read(table))

    def remove(self, table: str, condition: Column) -> None:
        """Remove rows from ``table``; only folders that hold such rows are written anew."""
        folders = []
        for folder in self.paths(table):
            rows = self.spark.read.schema(self.tables[table]).parquet(folder)
            holds_some = not rows.where(condition).isEmpty()
            folders.append(self._write_folder(table, rows.where(~condition)) if holds_some else folder)
        self._pending[table] = folders

    def clear(self, table: str) -> str:
        """A new, empty version of ``table``."""
        empty = self.spark.createDataFrame([], self.tables[table])
        return self.write(table, empty)

    def point(self, table: str, folder: str) -> None:
        """Make ``table`` use an existing version folder (a replace without a copy)."""
        self._pending[table] = [folder]

    def commit(self, lake_version: str | None) -> int:
        """Record every table's folder at once; returns the commit number."""
        last, committed, _ = self._latest()
        tables = {**committed, **self._pending}
        rows = [(t, ",".join(p), lake_version) for t, p in sorted(tables.items())]
        number = last + 1
        (
            self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .parquet(f"{self.root}/_commits/commit={number}")
        )
        self._pending.clear()
        self._newest = (number, {t: list(p) for t, p in tables.items()}, lake_version)
        return number

    def discard(self) -> None:
        """Forget uncommitted versions (their folders stay until cleaned up by the owner)."""
        self._pending.clear()
