"""Merge-on-read tables with one row per key that accept upserts without a full rewrite.

Each merge is written as a new *layer*, and reads combine the layers by key. Layers of similar size
are compacted into one (size-tiered compaction), so a table has O(log n) layers and each row is
rewritten O(log n) times.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.frames import union_by_name
from viewledger.schemas import Table
from viewledger.sources import folders
from viewledger.sources.dataset import empty_dataframe
from viewledger.sources.warehouse import Warehouse

# A layer triggers compaction when it is at most this many times the total size of smaller layers.
SIZE_RATIO = 2


@dataclass(frozen=True)
class LayeredTable:
    """A ``table`` partitioned by layer number, which ``combine`` reduces to one row per key.

    ``combine`` must be commutative, associative and idempotent, so that the table stays correct
    after a failure at any point and after any replay.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self, warehouse: Warehouse) -> DataFrame:
        columns = (name for name in self.table.columns if name != self.table.partition)
        df = warehouse.read(self.table, layers := self._sizes(warehouse))
        return (self.combine(df) if len(layers) > 1 else df).select(*columns)

    def merge(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Upsert rows as a new layer and compact if needed. Missing columns default to null."""
        df = union_by_name([empty_dataframe(warehouse.spark, self.table), df])
        self._add_layer(warehouse, df, self._sizes(warehouse))
        sizes = self._sizes(warehouse)
        layers = sorted(sizes, key=sizes.get)
        cumulative_size = 0
        to_compact = []
        for index, layer in enumerate(layers):
            if sizes[layer] <= SIZE_RATIO * cumulative_size:
                to_compact = layers[: index + 1]
            cumulative_size += sizes[layer]
        if to_compact:
            self._add_layer(warehouse, warehouse.read(self.table, to_compact), sizes)
            warehouse.clear(self.table, to_compact)

    def _add_layer(
        self, warehouse: Warehouse, df: DataFrame, existing_layers: Collection[int]
    ) -> None:
        new_layer = F.lit(
            next(number for number in count() if number not in existing_layers)
        )
        warehouse.replace(
            self.table, self.combine(df).withColumn(self.table.partition, new_layer)
        )

    def _sizes(self, warehouse: Warehouse) -> dict[int, int]:
        spark = warehouse.spark
        path = warehouse.path(self.table)
        prefix = f"{self.table.partition}="
        layer_dirs = [
            name for name in folders.list_dir(spark, path) if name.startswith(prefix)
        ]
        return {
            int(name.removeprefix(prefix)): folders.size_in_bytes(
                spark, f"{path}/{name}"
            )
            for name in folders.non_empty_subdirs(spark, path, layer_dirs)
        }
