"""Table and file I/O for a folder on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    """A file system path. Every `write_*` method overwrites its target, so reruns never duplicate rows."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop `FileSystem` and `Path` for this folder."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def is_at(self, path: str) -> bool:
        """Return whether `path` resolves to the same URI as this folder."""
        return self.uri() == Folder(self.spark, str(path)).uri()

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, hadoop_path = self.resolve()
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        file_system, hadoop_path = self.resolve()
        return file_system.exists(hadoop_path)

    def create(self) -> Folder:
        file_system, hadoop_path = self.resolve()
        file_system.mkdirs(hadoop_path)
        return self

    def create_temporary(self, name: str) -> Folder:
        """Create a new subfolder that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        file_system, hadoop_path = child.create().resolve()
        file_system.deleteOnExit(hadoop_path)
        return child

    def entries(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        file_system, hadoop_path = self.resolve()
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def rename(self, target: Folder) -> None:
        """Move this folder to `target`, which must not already exist."""
        file_system, hadoop_path = self.resolve()
        if target.exists():
            raise FileExistsError(target.path)
        if not file_system.rename(hadoop_path, target.resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame that reads it back."""
        df.write.parquet((self / name).path, mode="overwrite", partitionBy=partition_by)
        written_df = self.read_table(name, df.schema)
        return written_df.select(*df.columns) if partition_by else written_df

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet((self / name).path)

    def write_report(
        self, name: str, summary_df: DataFrame, one_file: bool = True
    ) -> DataFrame:
        """Write a summary as CSV with a header, preserving row order. Use `one_file` only for fixed-size summaries."""
        (summary_df.coalesce(1) if one_file else summary_df).write.csv(
            (self / f"{name}.csv").path,
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return summary_df

    def write_json(self, name: str, document: Any) -> None:
        (self / f"{name}.json").write_bytes(
            json.dumps(document, indent=2, ensure_ascii=False, default=str).encode()
        )

    def read_json(self, name: str) -> Any:
        return read_json(self.spark, (self / f"{name}.json").path)

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a small file at this path."""
        file_system, hadoop_path = self.resolve()
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the contents of the small file at this path."""
        file_system, hadoop_path = self.resolve()
        if not file_system.exists(hadoop_path):
            raise FileNotFoundError(self.path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, such as settings or model metadata."""
    return json.loads(Folder(spark, path).read_bytes())
