"""Partitioned Parquet tables that any Parquet reader can open."""

import json
import logging
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructField, StructType

from racklens import files
from racklens.operators.bounded import semi_join
from racklens.operators.rows import null_safe_anti_join
from racklens.schemas import CATALOG, SNAPSHOT
from racklens.scratch import materialize_counted

log = logging.getLogger(__name__)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`. Drop extra columns and raise on missing ones."""
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise ValueError(f"the rows lack the columns {', '.join(missing_columns)}")
    return df.to(schema)


class AppendResult(NamedTuple):
    """The input and inserted row counts of an append."""

    n_offered: int
    n_added: int


@dataclass(frozen=True)
class Ledger:
    """An append-only log of values, such as loaded crawl IDs, stored one per line in text files."""

    spark: SparkSession
    path: str
    column: StructField

    def read(self) -> DataFrame:
        """Read all recorded values. The result may contain duplicates."""
        files.make_folder(self.spark, self.path)
        value = col("value").cast(self.column.dataType).alias(self.column.name)
        return self.spark.read.text(self.path).select(value)

    def record(self, value: str) -> None:
        """Append a single value, given as a string."""
        files.write_text_atomically(self.spark, self.path, uuid.uuid4().hex, value)

    def record_all(self, df: DataFrame) -> None:
        """Append the distinct values of the ledger's column in `df`."""
        values = df.select(col(self.column.name).cast("string")).distinct()
        values.write.mode("append").text(self.path)


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with a declared schema, partitioned by the `partition_by` column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str

    def create(self) -> None:
        """Create an empty table if it does not exist; an existing one is left intact."""
        files.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table. Filtering on the partition column enables partition pruning."""
        return self.spark.read.schema(self.schema).parquet(self.path).to(self.schema)

    def append(self, df: DataFrame) -> int:
        """Append rows without deduplication and return the number written."""
        return self._write(df, "append")

    def append_new(
        self, df: DataFrame, key: Sequence[str], partitions: DataFrame | None = None
    ) -> AppendResult:
        """Idempotently append the rows whose `key` is not already in the table.

        Only partitions present in `df` are scanned. If `df` is expensive to recompute, pass their
        values as `partitions`; both counts are then collected while rows are written.
        """
        df = conform_to_schema(df, self.schema)
        if files.list_names(self.spark, self.path):
            partitions_df = df if partitions is None else partitions
            existing_df = semi_join(self.read(), partitions_df, self.partition_by)
            if not existing_df.isEmpty():
                should_materialize = partitions is not None
                df, n_input = (
                    materialize_counted(df) if should_materialize else (df, df.count())
                )
                return AppendResult(
                    n_input, self.append(null_safe_anti_join(df, existing_df, key))
                )
        n_added = self.append(df)
        return AppendResult(n_added, n_added)

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df` and return the row count. Idempotent."""
        return self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def ledger(self, name: str, column: StructField | None = None) -> Ledger:
        """Return a ledger stored with the table. `column` defaults to the partition column."""
        column = column or self.schema[self.partition_by]
        return Ledger(self.spark, f"{self.path}/_ledgers/{name}", column)

    def report(self, metrics: Mapping) -> None:
        """Log load metrics and save them as a JSON file in the table's `_loads` directory."""
        name = f"{time.time_ns()}.json"
        files.write_text_atomically(
            self.spark, f"{self.path}/_loads", name, json.dumps(metrics)
        )
        log.info("loaded into %s: %s", self.path, metrics)

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the Spark SQL catalog as `name`."""
        self.create()
        location = (
            files.qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.partition_by}) LOCATION '{location}'",
            args={"name": name},
        )
        self.spark.catalog.recoverPartitions(name)

    def _write(self, df: DataFrame, mode: str, **options: str) -> int:
        observation = Observation()
        observed_df = self._balanced(df).observe(
            observation, count("*").alias("n_rows")
        )
        observed_df.write.options(**options).parquet(self.path, mode, self.partition_by)
        return observation.get["n_rows"]

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files; AQE splits large partitions."""
        return conform_to_schema(df, self.schema).hint("rebalance", self.partition_by)


def open_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: str
) -> ParquetTable:
    """Open the table at `path`, creating it if it does not exist."""
    table = ParquetTable(spark, path, schema, partition_by)
    table.create()
    return table


def open_catalog(spark: SparkSession, path: str) -> ParquetTable:
    """Open or create the catalog table at `path`, partitioned by snapshot."""
    return open_table(spark, path, CATALOG, SNAPSHOT)


def add_to_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Append rejected rows to a Parquet directory, skipping those already quarantined."""
    spark = rejected_df.sparkSession
    if files.list_names(spark, path):
        rejected_df = null_safe_anti_join(
            rejected_df, spark.read.parquet(path), rejected_df.columns
        )
    rejected_df.write.parquet(path, mode="append")
