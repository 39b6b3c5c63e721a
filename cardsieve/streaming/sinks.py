"""Exactly-once Parquet sinks. Each micro-batch is committed under its batch ID, so replayed batches are skipped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from cardsieve.sources.folder import Folder
from cardsieve.sources.scratch import cached
from cardsieve.sources.tables import create_small_dataframe
from cardsieve.sources.versions import VersionStore


class AppendOnlyTable:
    """A table that appends each micro-batch atomically. Downstream queries can read it as a stream."""

    def __init__(self, folder: Folder, schema: StructType | str):
        self._folder = folder.create()
        self._schema = schema
        self._batches = VersionStore(folder)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self._batches:
            return _consume_batch(batch)
        with self._batches.publish(batch_id) as staging:
            staging.write_table("rows", batch)

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(self._schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def follow(self) -> DataFrame:
        return self._folder.spark.readStream.schema(self._schema).parquet(
            self._folder.path, recursiveFileLookup=True
        )


class KeyedTable:
    """A table of aggregates with one row per key. Each micro-batch is upserted by key.

    Rows are partitioned by the day of the first key column, which must be a date or timestamp. A snapshot holds only
    the partitions its micro-batch updated, plus a 'days.json' manifest mapping every day to its snapshot version.
    """

    def __init__(self, folder: Folder, schema: StructType, key: Sequence[str]):
        self._folder = folder
        self._schema = schema
        self._key = key
        self._snapshots = VersionStore(folder)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self._snapshots:
            return _consume_batch(batch)
        day_col = col(self._key[0]).cast("date").cast("string")
        manifest = self._homes()
        with cached(batch), self._snapshots.publish(batch_id) as staging:
            updated_days = {
                row[0] for row in batch.select(day_col).distinct().collect()
            }
            updated_keys = batch.select(struct(*self._key).alias("changed"))
            existing = self._read(
                {day: manifest[day] for day in updated_days & manifest.keys()}
            )
            merged = batch.unionByName(
                existing.join(
                    updated_keys, struct(*self._key) == col("changed"), "left_anti"
                )
            )
            staging.write_table(
                "rows",
                merged.withColumn("day", day_col).hint("rebalance", "day"),
                partition_by="day",
            )
            staging.write_json("days", manifest | dict.fromkeys(updated_days, batch_id))
        self._snapshots.drop_superseded(in_use=set(manifest.values()))

    def read(self) -> DataFrame:
        return self._read(self._homes())

    def _homes(self) -> dict[str, int]:
        latest = self._snapshots.latest()
        return latest.read_json("days") if latest else {}

    def _read(self, manifest: Mapping[str, int]) -> DataFrame:
        if not manifest:
            return create_small_dataframe(self._folder.spark, [], self._schema.toDDL())
        paths = [
            (self._snapshots[version] / "rows" / f"day={day}").path
            for day, version in manifest.items()
        ]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


def _consume_batch(batch: DataFrame) -> None:
    """Run an already written batch through the noop sink, since state stores commit only if every row is consumed."""
    batch.write.format("noop").mode("append").save()
