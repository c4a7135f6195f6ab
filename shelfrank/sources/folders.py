"""Minimal file utilities for any Hadoop-compatible file system."""

import os
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Readers may decode a whole row group of large arrays at once, so use a quarter of the default row group size.
_ROW_GROUP_BYTES = 32 << 20
# Parquet v2 delta-encodes IDs that overflow the dictionary. Check page size from the first row, which may be huge.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.page.size.row.check.min": 1,
}


class Folder:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def modified_at(self) -> int:
        """Return the last modification time of this path or its entries, in epoch milliseconds."""
        fs, hadoop_path = self._resolve()
        # Object stores have no directory modification time, so prefer the _SUCCESS marker that Spark writes.
        marker = self / "_SUCCESS"
        return (
            marker.modified_at()
            if marker.exists()
            else fs.getFileStatus(hadoop_path).getModificationTime()
        )

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def add_parquet(
        self, df: DataFrame, partition_by: str | None = None, compact: bool = False
    ) -> None:
        """Append ``df`` to the directory as Parquet. ``compact`` trades write time for smaller files."""
        writer = df.write.mode("append").option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.options(**(_PARQUET_WRITE_OPTIONS if compact else {})).parquet(
            self.path, partitionBy=partition_by
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        fs, hadoop_path = (self / name)._resolve()
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, name: str, text: str = "") -> None:
        """Atomically create a small file, so it can serve as a commit marker. The file must not already exist."""
        fs, hadoop_path = (self / name)._resolve()
        _, temp_path = (self / f"_{name}.{uuid.uuid4().hex}")._resolve()
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"another writer has created {self.path}/{name}")

    def _resolve(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


class TemporaryFolder(Folder):
    """A new, empty directory under ``parent``, deleted on application exit unless removed earlier.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._files, self._made = self._resolve()
        if self._files.exists(self._made) or not self._files.mkdirs(self._made):
            raise FileExistsError(f"cannot create a new folder at {self.path}")
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
