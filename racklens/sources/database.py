"""JDBC source and sink for the catalog table."""

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from math import ceil
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright, xxhash64

from racklens.operators.bounded import broadcast_if_small
from racklens.schemas import CATALOG, LONG, SNAPSHOT, TIME, extend_schema
from racklens.scratch import materialize, materialize_counted, output_folder, workspace
from racklens.session import is_local
from racklens.sources.tables import conform_to_schema
from racklens.sources.transactions import ClaimedWork, Database

ROWS_PER_REQUEST = 5000

# A slice is the set of rows published in a single transaction.
SLICE_KEY = ("load_no", "slice_no")

# Spark config prefix for the database connection: `url` and JDBC options such as `user`.
JDBC_SETTINGS = "spark.racklens.jdbc."

# SQL templates for string/timestamp conversion. Derby's plain casts use the JVM's time zone.
_STANDARD_CASTS = {
    "to_time": "CAST({0} AS TIMESTAMP)",
    "to_text": "CAST({0} AS CHAR(32))",
}
_DERBY_CASTS = {
    "to_time": "TIMESTAMP({0})",
    "to_text": "CHAR(DATE({0})) || ' ' || CHAR(TIME({0})) || SUBSTR(CAST({0} AS CHAR(32)), 20)",
}


@dataclass(frozen=True)
class SliceCommitLog:
    """Definition of a catalog's commit log table `<name>_<suffix>`, one row per committed slice."""

    suffix: str
    facts: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The slice key, row count and metadata (`facts`) columns. All are integers."""
        return *SLICE_KEY, "n_rows", *self.facts


_LOAD_COMMIT_LOG = SliceCommitLog("slices", ("n_slices", "checksum"))


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC catalog table with no index or key, accessed over `max_connections` connections.

    `options`, such as `user` and `password`, are passed to Spark's JDBC source. The snapshot time
    is stored as a timestamp but transferred as a string and cast by the database. Otherwise JDBC
    would apply each JVM's time zone, shifting values around daylight saving time transitions.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    rows_per_slice: int = 100_000

    def append(self, catalog: DataFrame, load_id: str | None = None) -> None:
        """Append the rows exactly once, creating the table if it does not exist.

        Loads with the same `load_id` share entries in the commit log `<name>_slices`, so a later
        load resumes an earlier one, even if that one is still running. If the input does not match
        the slices already committed, an error is raised and nothing is written.
        """
        load_no = int(
            hashlib.sha256((load_id or uuid.uuid4().hex).encode()).hexdigest()[:15], 16
        )
        with workspace(self.spark):
            df, n_rows = materialize_counted(conform_to_schema(catalog, CATALOG))
            self.publish(*self._unpublished(df, n_rows, load_no), _LOAD_COMMIT_LOG)

    def open_ledger(self, commit_log: SliceCommitLog) -> DataFrame:
        """Read the commit log, creating it and the table if needed. Safe for concurrent loads."""
        log_table = self._name_of(commit_log)
        empty_df = self.spark.createDataFrame([], CATALOG).limit(0)
        with self._database.creating(self.name):
            self._insert(empty_df, self.name)
        if not self._database.has_table(log_table):
            column_defs = ", ".join(
                f"{self._quoted(c)} NUMERIC(19) NOT NULL" for c in commit_log.columns
            )
            primary_key = f"PRIMARY KEY ({self._listed(SLICE_KEY)})"
            with self._database.creating(log_table):
                self._database.execute(
                    f"CREATE TABLE {log_table} ({column_defs}, {primary_key})"
                )
        return self._load(dbtable=log_table).select(
            *(col(c).cast(LONG) for c in commit_log.columns)
        )

    def publish(
        self, df: DataFrame, slices: DataFrame, commit_log: SliceCommitLog
    ) -> None:
        """Publish catalog rows tagged with `SLICE_KEY`; `slices` holds their commit log entries.

        A task that loses its executor after committing is retried and inserts duplicates. Tasks
        therefore write to a staging table, tagging each row with their attempt ID. One complete
        attempt per slice is then published, up to `max_connections` at a time, each in the same
        transaction as its commit log entry. Slices that are already committed are skipped.
        """
        suffix = uuid.uuid4().hex[:12]
        staging_table = f"{self.name}_{suffix}"
        df = df.select(*CATALOG.names, *SLICE_KEY)
        serialized_df = df.withColumn(SNAPSHOT, col(SNAPSHOT).cast("string"))
        partition_id = pmod(
            F.hash("load_no") + col("slice_no"), self.max_connections
        ).cast("int")
        tagged_df = _with_task_attempt_id(
            serialized_df.repartitionById(self.max_connections, partition_id)
        )
        column_types = f"{SNAPSHOT} VARCHAR(32)"
        self._insert(
            tagged_df.limit(0),
            staging_table,
            mode="error",
            createTableColumnTypes=column_types,
        )
        try:
            self._insert(tagged_df, staging_table)
            index_columns = self._listed(SLICE_KEY)
            self._database.execute(
                f"CREATE INDEX i{suffix} ON {staging_table} ({index_columns})"
            )
            attempts = self._whole_attempts(
                slices.select(*commit_log.columns), staging_table
            )
            transactions = self._publications(attempts, staging_table, commit_log)
            self._database.run_all(transactions, self.max_connections)
        finally:
            self._database.execute(f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned by `product_id`."""
        id_column = self._quoted("product_id")
        bounds_query = f"SELECT MIN({id_column}) AS low_id, MAX({id_column}) AS high_id FROM {self.name}"
        min_id, max_id = self._load(query=bounds_query).first()
        df = self._load(
            dbtable=f"(SELECT {self._columns('to_text')} FROM {self.name}) t",
            partitionColumn="product_id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.max_connections,
            fetchsize=ROWS_PER_REQUEST,
        )
        return conform_to_schema(
            df.withColumn(SNAPSHOT, col(SNAPSHOT).cast(TIME)), CATALOG
        )

    @cached_property
    def _database(self) -> Database:
        return Database(self.spark, self.url, self.options)

    def _name_of(self, commit_log: SliceCommitLog) -> str:
        return f"{self.name}_{commit_log.suffix}"

    def _unpublished(
        self, df: DataFrame, n_rows: int, load_no: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unpublished rows, tagged with `SLICE_KEY`, and their commit log entries."""
        commits = materialize(
            self.open_ledger(_LOAD_COMMIT_LOG).filter(col("load_no") == load_no)
        )
        prior_commit = commits.first()
        n_slices = (
            prior_commit["n_slices"]
            if prior_commit
            else max(1, ceil(n_rows / self.rows_per_slice))
        )
        row_hash = xxhash64(*CATALOG.names)
        sliced_df = df.withColumns(
            {"load_no": lit(load_no), "slice_no": pmod(row_hash, n_slices)}
        )
        checksum = F.sum(shiftright(row_hash, 32)).alias("checksum")
        slices = materialize(
            sliced_df.groupBy(*SLICE_KEY)
            .agg(count("*").alias("n_rows"), checksum)
            .withColumn("n_slices", lit(n_slices))
            .to(commits.schema)
        )
        if not prior_commit:
            return sliced_df, slices
        if not commits.subtract(slices).isEmpty():
            raise ValueError(
                f"{self.name} holds other rows under this load id; take a new one"
            )
        committed_slices = broadcast_if_small(commits.select("slice_no"))
        return sliced_df.join(committed_slices, "slice_no", "anti"), slices.join(
            committed_slices, "slice_no", "anti"
        )

    def _whole_attempts(self, slices: DataFrame, staging_table: str) -> DataFrame:
        """Return each slice with the latest task `attempt` that staged all of its rows."""
        keys = self._listed([*SLICE_KEY, "attempt"])
        staged_counts = self._load(
            query=f"SELECT {keys}, COUNT(*) AS n FROM {staging_table} GROUP BY {keys}"
        )
        staged_counts = staged_counts.toDF(*SLICE_KEY, "attempt", "n_rows")
        complete_attempts = slices.join(staged_counts, [*SLICE_KEY, "n_rows"], "left")
        latest_attempts = materialize(
            complete_attempts.groupBy(*slices.columns).agg(
                F.max("attempt").alias("attempt")
            )
        )
        if not latest_attempts.filter("attempt IS NULL").isEmpty():
            raise RuntimeError(
                f"{staging_table} lacks rows; nothing more was added to {self.name}"
            )
        return latest_attempts

    def _publications(
        self, attempts: DataFrame, staging_table: str, commit_log: SliceCommitLog
    ) -> Iterator[ClaimedWork]:
        """Build one transaction per slice, fetching one partition at a time to the driver."""
        log_insert = f"INSERT INTO {self._name_of(commit_log)} ({self._listed(commit_log.columns)})"

        def build_transaction(slice_row: Row) -> ClaimedWork:
            values = ", ".join(str(slice_row[name]) for name in commit_log.columns)
            return ClaimedWork(
                f"{log_insert} VALUES ({values})",
                self._copy_statement(staging_table, slice_row),
            )

        return map(build_transaction, attempts.orderBy(*SLICE_KEY).toLocalIterator())

    def _copy_statement(self, staging_table: str, slice_row: Row) -> str:
        predicates = (
            f"{self._quoted(name)} = {slice_row[name]}"
            for name in (*SLICE_KEY, "attempt")
        )
        return (
            f"INSERT INTO {self.name} ({self._listed(CATALOG.names)}) "
            f"SELECT {self._columns('to_time')} FROM {staging_table} WHERE {' AND '.join(predicates)}"
        )

    def _columns(self, cast: str) -> str:
        """Build the catalog's SELECT list, applying the given cast to the snapshot time."""
        casts = _DERBY_CASTS if self.url.startswith("jdbc:derby:") else _STANDARD_CASTS
        columns = {name: self._quoted(name) for name in CATALOG.names}
        columns[SNAPSHOT] = (
            f"{casts[cast].format(columns[SNAPSHOT])} AS {columns[SNAPSHOT]}"
        )
        return ", ".join(columns.values())

    def _insert(
        self, df: DataFrame, name: str, mode: str = "append", **options
    ) -> None:
        writer = df.write.options(
            numPartitions=self.max_connections, batchsize=ROWS_PER_REQUEST
        )
        writer.options(**options).jdbc(self.url, name, mode, dict(self.options))

    def _load(self, **options) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(url=self.url, **options)
        return reader.options(**self.options).load()

    def _quoted(self, column: str) -> str:
        return self._database.quoted(column)

    def _listed(self, columns: Iterable[str]) -> str:
        return ", ".join(map(self._quoted, columns))


def configured_table(
    spark: SparkSession,
    name: str,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DatabaseTable:
    """Return the table at `url`, falling back to the configured URL, then an embedded database."""
    settings = {
        key.removeprefix(JDBC_SETTINGS): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTINGS)
    }
    configured_url = settings.pop("url", None)
    url = url or configured_url or embedded_database(spark)
    return DatabaseTable(spark, url, name, {**settings, **(options or {})})


def embedded_database(spark: SparkSession) -> str:
    """Return the URL of a new embedded Derby database, for trying the sink without a server.

    Requires a local session, because the database is visible only to the process that opens it.
    """
    if not is_local(spark):
        raise ValueError("give the JDBC URL of a database that all executors can reach")
    output_uri = urlparse(output_folder(spark, "database"))
    folder = (
        output_uri.path
        if output_uri.scheme in ("", "file")
        else tempfile.mkdtemp(prefix="racklens-")
    )
    os.makedirs(folder, exist_ok=True)
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return f"jdbc:derby:{folder}/catalog;create=true"


def _with_task_attempt_id(df: DataFrame) -> DataFrame:
    """Add an `attempt` column with each row's task attempt ID, unique within the application."""

    def append_attempt_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        attempt_id = TaskContext.get().taskAttemptId()
        return (
            batch.append_column("attempt", pa.repeat(attempt_id, len(batch)))
            for batch in batches
        )

    return df.mapInArrow(append_attempt_id, extend_schema(df.schema, attempt=LONG))
