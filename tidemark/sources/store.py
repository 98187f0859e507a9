"""Parquet table store for the fact, the process log and the count tables.

Tables are plain Parquet folders. The fact is partitioned by the day of its
partition-source column. Every write adds new day folders beside the present
ones; a manifest then lists the folders that make up the new version, and one
row in the version log switches readers to it. So a failed or stopped write is
never seen, and no day is missing while a merge runs.

Folders live under a :class:`Workspace`, which is rooted in the session's
``spark.checkpoint.dir`` (a folder the whole cluster shares).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import TableSpec

# Upper bound on rows per written Parquet file.
MAX_RECORDS_PER_FILE = 5_000_000


def workspace_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the whole cluster"
        )
    return root.rstrip("/")


class Workspace:
    """A fresh folder for one run's tables, staging copies and checkpoints."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        base = (root or workspace_root(spark)).rstrip("/")
        self.root = f"{base}/tidemark/{name}-{uuid.uuid4().hex[:12]}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def staging(self, name: str) -> str:
        return self.path("_staging", f"{name}-{uuid.uuid4().hex[:12]}")


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_partitioned(df: DataFrame, path: str, part_col: str) -> None:
    """Write ``df`` as one folder per ``part_col`` value.

    Rows are gathered by day. While the write runs, Spark compares the sizes of
    the shuffled days with ``spark.sql.adaptive.advisoryPartitionSizeInBytes``: a
    day above it is written by several tasks, and small days share one.
    """
    (
        df.hint("rebalance", part_col)
        .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(part_col)
        .parquet(path)
    )


VERSIONS = T.StructType(
    [
        T.StructField("PATH", T.StringType()),
        T.StructField("VERSION", T.LongType()),
        T.StructField("CAUSE", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Version:
    """One state of a table: its number, its folder, and what brought it about."""

    number: int
    path: str | None
    cause: str | None


class VersionLog:
    """The folders that have held a table, numbered; the highest number is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = LogTable(spark, f"{path}/_versions", VERSIONS)

    def last(self, cause: str) -> Version | None:
        """The newest version that ``cause`` brought about."""
        row = self.log.read().where(F.col("CAUSE") == cause).orderBy(F.col("VERSION").desc()).first()
        return None if row is None else Version(row["VERSION"], row["PATH"], row["CAUSE"])

    def current(self) -> Version:
        row = self.log.read().orderBy(F.col("VERSION").desc(), F.col("PATH").desc()).first()
        return Version(0, None, None) if row is None else Version(row["VERSION"], row["PATH"], row["CAUSE"])

    def switch_to(self, path: str, cause: str | None = None) -> None:
        number = F.lit(self.current().number + 1)
        self.log.append(self.spark.range(1).select(F.lit(path).alias("PATH"), number.alias("VERSION"), F.lit(cause).alias("CAUSE")))


# The day folders of one version: the write that made each folder, and the days
# of its rows by the counted column.
MANIFEST = "WRITE_ID string, PARTITION_DAY date, DAY_DATE date, ROW_COUNT long"


class FactStore:
    """A type-1 fact stored as Parquet in one folder per day, in versions.

    A version is a manifest: its rows name the day folders, each with the row
    counts by day of ``count_by``. A change writes folders for the days it touches
    and a manifest that names them instead of the old ones; nothing else is
    rewritten or recounted. Earlier versions stay readable until their folders
    are removed.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, count_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.count_by = count_by or spec.partition_source
        self.versions = VersionLog(spark, self.path)
        self._scan: DataFrame | None = None
        self._own_writes: set[str] = set()

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def part_col(self) -> str:
        return self.spec.partition_col

    def _schema(self) -> T.StructType:
        extra = [T.StructField("WRITE_ID", T.StringType()), T.StructField(self.part_col, T.DateType())]
        return T.StructType(self.spec.struct(with_comments=False).fields + extra)

    def with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.spec.names, F.to_date(F.col(self.spec.partition_source)).alias(self.part_col)
        )

    def manifest(self, version: Version | None = None) -> DataFrame:
        path = (version or self.versions.current()).path
        if path is None:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(path)

    def _folder(self, write: str, day: dt.date | None) -> str:
        value = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        return f"{self.data_path}/WRITE_ID={write}/{self.part_col}={value}"

    def folders(self, version: Version | None = None) -> set[tuple[str, dt.date | None]]:
        """Write and day of each folder of a version; at most one per day of the calendar."""
        rows = self.manifest(version).select("WRITE_ID", "PARTITION_DAY").distinct().collect()
        return {(row[0], row[1]) for row in rows}

    def exists(self) -> bool:
        return self.versions.current().path is not None

    def read_version(self, version: Version) -> DataFrame:
        """A version's rows with their partition day."""
        paths = sorted(self._folder(*folder) for folder in self.folders(version))
        if not paths:
            return self.spark.createDataFrame([], self._schema()).drop("WRITE_ID")
        reader = self.spark.read.schema(self._schema()).option("basePath", self.data_path)
        return reader.parquet(*paths).drop("WRITE_ID")

    def read(self, with_partition: bool = False) -> DataFrame:
        """The current version. The scan (and its file listing) is reused until
        the next write through this store."""
        if self._scan is None:
            self._scan = self.read_version(self.versions.current())
        return self._scan if with_partition else self._scan.select(*self.spec.names)

    def day_counts(self) -> DataFrame:
        """Rows per day of ``count_by`` (DAY_DATE, ROW_COUNT), summed from the manifest alone."""
        return self.manifest().groupBy("DAY_DATE").agg(F.sum("ROW_COUNT").alias("ROW_COUNT")).where("ROW_COUNT > 0")

    def days_of(self, keys: DataFrame, version: Version | None = None) -> list[dt.date]:
        """The partition days that hold one of ``keys``, by a scan of the key columns alone."""
        rows = self.read_version(version) if version else self.read(with_partition=True)
        found = rows.select(*self.spec.keys, self.part_col).join(keys, self.spec.keys, "left_semi")
        return [row[0] for row in found.select(self.part_col).distinct().collect()]

    def of_days(self, days: list[dt.date], version: Version | None = None) -> DataFrame:
        """The stored rows of some partition days; other folders are not read."""
        rows = self.read_version(version) if version else self.read(with_partition=True)
        return rows.where(F.col(self.part_col).isin(days)).select(*self.spec.names)

    def holding(self, keys: DataFrame, version: Version | None = None) -> DataFrame:
        """All rows of the days that hold one of ``keys``, so a merge reads the
        other columns only where it can change something."""
        return self.of_days(self.days_of(keys, version), version)

    def refresh(self) -> None:
        """Forget the reused scan, so the next read looks for a newer version."""
        self._scan = None

    def draft(self, df: DataFrame, days: list[dt.date] | None = None) -> str:
        """Write a version without switching to it; returns its manifest for :meth:`publish`.

        ``df`` is the full new content of ``days``, or of the whole table. A day
        in ``days`` without rows disappears; other days keep their folders.
        """
        write = uuid.uuid4().hex[:12]
        path = f"{self.data_path}/WRITE_ID={write}"
        write_partitioned(self.with_partition(df), path, self.part_col)
        self._own_writes.add(write)
        written = self.spark.read.schema(T.StructType([f for f in self._schema() if f.name != "WRITE_ID"])).parquet(path)
        counts = written.groupBy(F.lit(write).alias("WRITE_ID"), F.col(self.part_col).alias("PARTITION_DAY"),
                                 F.to_date(self.count_by).alias("DAY_DATE")).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
        if days is not None:
            counts = counts.unionByName(self.manifest().where(~F.col("PARTITION_DAY").isin(days) | F.col("PARTITION_DAY").isNull()))
        return self._draft_manifest(counts)

    def _draft_manifest(self, rows: DataFrame) -> str:
        path = f"{self.path}/manifests/{uuid.uuid4().hex[:12]}"
        rows.coalesce(1).write.parquet(path)
        return path

    def publish(self, draft: str, cause: str) -> None:
        """Switch readers to a drafted version with one small write."""
        self.versions.switch_to(draft, cause)
        self._scan = None

    def replace(self, df: DataFrame, cause: str = "replace") -> None:
        """Replace the whole table; readers see the new rows only once all are written."""
        self.publish(self.draft(df), cause)

    def drop_partitions_before(self, last_expired_day: dt.date) -> list[str]:
        """Take every partition day on or before ``last_expired_day`` out of the table.

        No row is read or written. The files of these days are deleted if this
        store wrote them. Folders left by earlier runs are returned, for the
        storage's own clean-up.
        """
        kept = self.manifest().where((F.col("PARTITION_DAY") > F.lit(last_expired_day)) | F.col("PARTITION_DAY").isNull())
        expired = {(write, day) for write, day in self.folders() if day is not None and day <= last_expired_day}
        self.publish(self._draft_manifest(kept), "expiry")
        for write, day in expired:
            if write in self._own_writes:
                self._delete(self._folder(write, day))
        return sorted(self._folder(write, day) for write, day in expired if write not in self._own_writes)

    def _delete(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


class LogTable:
    """An append-only Parquet table (process log, dependency configuration)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        return _exists(self.spark, self.path, self.schema)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "append"
        ).parquet(self.path)


class KeyedTable:
    """A small Parquet table upserted by key (for example daily row counts)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 workspace: Workspace):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.workspace = workspace
        self.versions = VersionLog(spark, path)

    def read(self) -> DataFrame:
        path = self.versions.current().path
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def replace_where(self, column: str, value, rows: DataFrame) -> None:
        """Replace every row whose ``column`` equals ``value`` with ``rows``."""
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        kept = self.read().where(~(F.col(column) == F.lit(value)) | F.col(column).isNull())
        self._swap(kept.unionByName(rows.select(*cols)))

    def _swap(self, merged: DataFrame) -> None:
        path = f"{self.path}/v-{uuid.uuid4().hex[:12]}"
        merged.write.parquet(path)
        self.versions.switch_to(path)

    def upsert(self, rows: DataFrame) -> None:
        """Replace rows whose key is in ``rows``, keep all others, add the new ones."""
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        rows = rows.select(*cols)
        same = F.lit(True)
        for key in self.keys:
            same &= F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}"))
        kept = self.read().alias("old").join(rows.select(*self.keys).alias("new"), same, "left_anti")
        merged = kept.unionByName(rows)
        self._swap(merged)
