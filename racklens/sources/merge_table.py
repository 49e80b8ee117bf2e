"""A merge-on-read Parquet table with atomic, incremental commits.

Each merge writes its changes as a new layer and commits it by adding a manifest of active layers.
Readers combine those layers. A layer is compacted into the previous one once it reaches half that
layer's size, so the layer count and write amplification grow only logarithmically.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from racklens import files
from racklens.operators.rows import keep_first
from racklens.schemas import LONG, extend_schema
from racklens.sources.tables import conform_to_schema

Combiner = Callable[[DataFrame], DataFrame]


def keep_latest_by_key(key: Sequence[str]) -> Combiner:
    """Return a combiner that keeps the most recently merged row for each key."""
    return lambda df: keep_first(df, key, [desc("version")])


class MergeTable:
    """A single-writer, merge-on-read table.

    `combine` deduplicates or aggregates rows, each tagged with the `version` that wrote it. It must
    be associative, because it is applied to subsets of the table and again to its own output.

    Superseded layers written by this instance are deleted on the next write, giving readers time to
    finish. Layers from earlier runs are not deleted; `unused_folders` lists the superseded ones.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, combine: Combiner
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._combine = combine
        self._own: dict[str, files.ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        layers = self._layers()
        df = self._rows(layers)
        return (self._combine(df) if len(layers) > 1 else df).select(*self.schema.names)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, whose rows must already be combined."""
        self._remove_replaced(self._layers())
        self._add_layer({}, df)

    def merge(self, changes: DataFrame) -> None:
        """Merge rows into the table, compacting layers as needed."""
        layers = self._layers()
        self._remove_replaced(layers)
        changes = conform_to_schema(changes, self.schema).withColumn("version", lit(0))
        layers = self._add_layer(layers, self._combine(changes))
        layers_to_compact = dict([layers.popitem()])
        while layers and [*layers.values()][-1] <= 2 * sum(layers_to_compact.values()):
            layers_to_compact.update([layers.popitem()])
        if len(layers_to_compact) > 1:
            self._add_layer(layers, self._combine(self._rows(layers_to_compact)))

    def unused_folders(self) -> list[str]:
        """List directories of superseded layers and aborted writes. Do not call during a write."""
        unused = set(files.list_names(self.spark, self.path)) - self._layers().keys()
        return [f"{self.path}/{name}" for name in sorted(unused)]

    def _add_layer(self, base_layers: dict[str, int], df: DataFrame) -> dict[str, int]:
        names = files.list_names(self.spark, self.path)
        version = int(names[-1].partition("-")[0]) + 1 if names else 1
        folder = files.ManagedFolder(self.spark, self.path, f"{version:012d}")
        self._own[folder.name] = folder
        versioned_df = conform_to_schema(df, self.schema).withColumn(
            "version", lit(version).cast(LONG)
        )
        versioned_df.write.parquet(f"{folder.path}/rows")
        layers = base_layers | {folder.name: self._rows([folder.name]).count()}
        files.write_text_atomically(
            self.spark, folder.path, "layers.json", json.dumps(layers, indent=1)
        )
        return layers

    def _rows(self, layers: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(extend_schema(self.schema, version=LONG))
        return reader.parquet(*(f"{self.path}/{name}/rows" for name in layers))

    def _layers(self) -> dict[str, int]:
        """Return the active layers and their row counts, oldest first."""
        for name in reversed(files.list_names(self.spark, self.path)):
            if "layers.json" in files.list_names(self.spark, f"{self.path}/{name}"):
                return json.loads(
                    files.read_text(self.spark, f"{self.path}/{name}/layers.json")
                )
        return {}

    def _remove_replaced(self, active_layers: dict[str, int]) -> None:
        for name in self._own.keys() - active_layers.keys():
            self._own.pop(name).remove()
