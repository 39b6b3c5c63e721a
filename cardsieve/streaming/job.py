"""Manage the lifecycle of the queries in a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardsieve.session import SHUFFLE_PARTITIONS, overridden, get_shuffle_task_count
from cardsieve.sources.folder import Folder
from cardsieve.sources.requests import PARSER_SETTINGS
from cardsieve.streaming.sinks import AppendOnlyTable, KeyedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Also merge sessions before the shuffle, so that a hot card is reduced to a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StreamingJob:
    """A group of queries that read Parquet files from `landing` and write tables and checkpoints to `out`.

    Files must land in arrival order. A job restarted with the same folders resumes from its checkpoints.
    """

    def __init__(
        self,
        landing: Folder,
        out: Folder,
        interval: str = "0 seconds",
        max_files: int | None = None,
    ):
        self.landing, self.out = landing.create(), out
        self._interval = interval
        self._max_files = max_files
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamingJob:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in reversed(self._queries):
            query.stop()

    def arrivals(self, schema: StructType) -> DataFrame:
        """Read the landing folder as a stream."""
        reader = self.out.spark.readStream.schema(schema)
        if self._max_files:
            reader = reader.option("maxFilesPerTrigger", self._max_files)
        return reader.parquet(self.landing.path, recursiveFileLookup=True)

    def start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Start a query with its own checkpoint. `write_batch` must be idempotent, as micro-batches can be replayed."""
        spark = self.out.spark
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(processingTime=self._interval)
            .foreachBatch(write_batch)
        )
        with overridden(
            spark,
            {
                **_STATE_SETTINGS,
                **PARSER_SETTINGS,
                SHUFFLE_PARTITIONS: str(get_shuffle_task_count(spark)),
            },
        ):
            self._queries.append(
                writer.start(checkpointLocation=self.checkpoint(name).path)
            )

    def append(self, name: str, stream: DataFrame) -> AppendOnlyTable:
        table = AppendOnlyTable(self.out / name, stream.schema)
        self.start(name, stream, table.write)
        return table

    def upsert(
        self, name: str, aggregates: DataFrame, key: Sequence[str]
    ) -> KeyedTable:
        table = KeyedTable(self.out / name, aggregates.schema, key)
        self.start(name, aggregates, table.write, "update")
        return table

    def checkpoint(self, name: str) -> Folder:
        return self.out / "checkpoints" / name

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        for query in self._queries:
            query.processAllAvailable()

    def take_in(self) -> None:
        """Block until the first query has processed all available input."""
        self._queries[0].processAllAvailable()
