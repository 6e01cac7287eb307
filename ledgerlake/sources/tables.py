"""Published tables that switch together.

A ``TableStore`` keeps every publication in folders of its own and never rewrites or
deletes earlier ones:

    <root>/<table>/run_id=<run_id>/    Parquet files of one table
    <root>/commits/<run_id>/           one row, written last

The newest commit is the one pointer that all tables follow: the catalog names are views
that look it up when they are read. So a query sees either every table of the old run or
every table of the new one, and a run that fails before its commit changes nothing.
Run ids sort by creation time. Retention of old runs is left to the operator.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir

COMMITS = "commits"
DATABASE = "ledgerlake"  # of the catalog names, so that no table of the caller's is replaced


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class TableSpec:
    """How one table of a run is laid out on disk."""

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    partitions: int | None = None
    # Extra range keys for partitioned tables, so one large partition value (a busy
    # day) is written by several tasks instead of one.
    spread_by: Sequence[str] = ()


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    specs: dict[str, TableSpec] = field(default_factory=dict)

    def table_path(self, run_id: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}/run_id={run_id}"

    @property
    def commits_path(self) -> str:
        return f"{self.root.rstrip('/')}/{COMMITS}"

    # ------------------------------------------------------------ writing

    def write(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table into the (not yet committed) run and return it read back."""
        spec = self.specs.get(name, TableSpec())
        out = df
        if spec.cluster_by:
            # Range partitioning gives files with non-overlapping key ranges (equal keys
            # stay in one file); the sort orders rows inside each file.
            n = spec.partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            keys = [F.col(c).asc_nulls_first() for c in spec.cluster_by]
            out = out.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        elif spec.partition_by:
            n = spec.partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            out = out.repartitionByRange(n, *[F.col(c) for c in (*spec.partition_by, *spec.spread_by)])
        writer = out.write.mode("errorifexists")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        path = self.table_path(run_id, name)
        writer.parquet(path)
        reader = self.spark.read.schema(df.schema)
        if spec.partition_by:
            reader = reader.option("basePath", path)
        return reader.parquet(path)

    def commit(self, run_id: str, tables: Sequence[str]) -> None:
        """Make ``run_id`` current, for all its tables at once."""
        marker = self.spark.createDataFrame(
            [(run_id, ",".join(tables), time.time())], "run_id string, tables string, committed_at double"
        )
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.commits_path}/{run_id}")

    def publish(
        self,
        tables: dict[str, DataFrame | Callable[[], DataFrame]],
        *,
        validate: Callable[[dict[str, DataFrame]], None] | None = None,
        run_id: str | None = None,
    ) -> tuple[str, dict[str, DataFrame]]:
        """Write the tables in the given order, validate, then commit the run.

        A value may be a callable, evaluated after the tables before it are written,
        so a later table can be built from the stored earlier ones.
        """
        run = run_id or new_run_id()
        written: dict[str, DataFrame] = {}
        for name, df in tables.items():
            frame = df() if callable(df) else df
            written[name] = self.write(run, name, frame)
        if validate is not None:
            validate(written)
        self.commit(run, list(written))
        return run, written

    # ------------------------------------------------------------ reading

    def commits(self) -> DataFrame | None:
        """One row for each committed run, or None before the first commit."""
        return read_if_exists(self.spark, f"{self.commits_path}/*")

    def current_run(self) -> str | None:
        """The newest committed run id, or None before the first commit."""
        commits = self.commits()
        return None if commits is None else commits.agg(F.max("run_id")).first()[0]

    def read(self, name: str, run_id: str | None = None, schema=None) -> DataFrame:
        run = run_id or self.current_run()
        if run is None:
            raise LookupError(f"no committed run under {self.root}")
        path = self.table_path(run, name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if self.specs.get(name, TableSpec()).partition_by:
            reader = reader.option("basePath", path)
        return reader.parquet(path)

    def register(self, names: Sequence[str], prefix: str = "") -> None:
        """Give tables catalog names that always show the newest committed run."""
        for name in names:
            columns = self.read(name).columns
            newest = f"SELECT max(run_id) FROM parquet.`{self.commits_path}/*`"
            define_view(
                self.spark,
                prefix + name,
                f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM parquet.`{self.root.rstrip('/')}/{name}` WHERE run_id = ({newest})",
            )


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files under ``path``, or None if there is no such path."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """(Re)define a view in this library's database."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{shared_dir(spark)}/catalog'")
    spark.sql(f"CREATE OR REPLACE VIEW {DATABASE}.`{name}` AS {query}")


def published(spark: SparkSession, name: str) -> DataFrame:
    """The current rows of a registered table."""
    return spark.table(f"{DATABASE}.`{name}`")
