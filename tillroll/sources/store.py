"""Write-once folders with append-only logs, so readers see whole results and nothing is overwritten.

``TableStore`` keeps versions of a set of tables.  A version lists the folders of each of its tables.  A commit
writes new folders, for tables that it replaces or adds rows to, and only then appends a version to the
``_versions`` log; all other folders stay as they are, shared with earlier versions.  A commit that stops midway
leaves folders that no version names, and the next attempt writes new ones, so a restart never doubles rows.

``RunLog`` does the same for whole job outputs (models, CSV hand-offs): each
run writes into a fresh sub-folder and records it when done.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TABLE = "struct<name: string, schema: string, folders: array<string>>"
_VERSIONS = f"version bigint, committed_at timestamp, tables array<{_TABLE}>"

_RUN_SCHEMA = T.StructType([
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("folder", T.StringType()),
])


def _fresh_name(prefix: str) -> str:
    return f"{prefix}-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:10]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _row(self, version: int | None = None) -> Row | None:
        """One version of the log, the latest by default."""
        try:
            log = self.spark.read.schema(_VERSIONS).parquet(f"{self.root}/_versions")
        except AnalysisException:
            return None
        if version is not None:
            log = log.where(F.col("version") == version)
        return log.orderBy(F.desc("version")).first()

    def _tables(self, version: int | None = None) -> dict[str, tuple[str, list[str]]]:
        """Schema and folders of each table of a version."""
        row = self._row(version)
        return {t["name"]: (t["schema"], list(t["folders"])) for t in row["tables"]} if row else {}

    def latest_version(self) -> int | None:
        row = self._row()
        return row["version"] if row else None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        tables = self._tables(version)
        if name not in tables:
            raise FileNotFoundError(f"no table {name} in version {version or 'latest'} under {self.root}")
        schema, folders = tables[name]
        paths = [folder if "/" in folder else f"{self.root}/{folder}/{name}" for folder in folders]
        return self.spark.read.schema(T.StructType.fromDDL(schema)).parquet(*paths)

    def has(self, name: str) -> bool:
        return name in self._tables()

    def unchanged(self, names: list[str], since: int) -> bool:
        """Whether the latest version holds the same rows of these tables as version ``since``."""
        now, then = self._tables(), self._tables(since)
        return all(name in then and now[name] == then[name] for name in names)

    def adopt(self, tables: dict[str, tuple[T.StructType, str]]) -> int:
        """Start a version from tables that lie elsewhere (schema and path); they are read in place and never changed."""
        return self._record({name: (schema.toDDL(), [path]) for name, (schema, path) in tables.items()})

    def commit(self, tables: dict[str, DataFrame], added: dict[str, DataFrame] | None = None) -> int:
        """Record a version with ``tables`` in place of those of the same name and the ``added`` rows behind those that
        are there.  Added rows take the columns of their table.  Every other table stays as it was."""
        held = self._tables()
        folder = _fresh_name("v")
        for name, df in tables.items():
            df.write.parquet(f"{self.root}/{folder}/{name}")
            held[name] = (df.schema.toDDL(), [folder])
        for name, df in (added or {}).items():
            schema, folders = held[name]
            columns = [F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in T.StructType.fromDDL(schema)]
            path = f"{self.root}/{folder}/{name}"
            df.select(columns).write.parquet(path)
            if not self.spark.read.schema(schema).parquet(path).isEmpty():
                held[name] = (schema, [*folders, folder])
        return self._record(held)

    def _record(self, tables: dict[str, tuple[str, list[str]]]) -> int:
        version = (self.latest_version() or 0) + 1
        entry = (version, dt.datetime.now(dt.timezone.utc), [(name, *table) for name, table in tables.items()])
        self.spark.createDataFrame([entry], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        return version


class RunLog:
    """Fresh output folders for repeated runs of one job, and the latest finished one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_folder(self) -> str:
        return f"{self.root}/{_fresh_name('run')}"

    def finish(self, folder: str) -> None:
        entry = self.spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), folder)], _RUN_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")

    def latest(self) -> str | None:
        try:
            log = self.spark.read.schema(_RUN_SCHEMA).parquet(f"{self.root}/_runs")
        except AnalysisException:
            return None
        row = log.orderBy(F.desc("finished_at"), F.desc("folder")).select("folder").first()
        return row[0] if row else None
