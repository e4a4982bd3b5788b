"""Access folders, source files and small control files on any file system that Spark supports."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _entry(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._file_system.getContentSummary(self._entry()).getLength()

    def read_json(self, name: str) -> Any:
        """Read a small JSON file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._entry(staging_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(staging_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        if self.exists(new_name) or not self._file_system.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(
                f"cannot publish {self.path}/{new_name}: another writer came first"
            )

    def versions(self) -> list[str]:
        """Return the names of the versions published in this folder, oldest first."""
        return [name for name in self.names() if name.isdigit()]

    def publish_version(self, write: Callable[[str], object]) -> "Folder":
        """Call ``write`` with a staging path, then publish it as the next version. Earlier versions are retained."""
        staging_name = f"draft-{uuid.uuid4().hex}"
        write(f"{self.path}/{staging_name}")
        self.rename(
            staging_name, name := f"{int(max(self.versions(), default=0)) + 1:06d}"
        )
        return self / name

    def latest_version(self) -> "Folder":
        """Return the latest published version, or this folder itself if it has none."""
        versions = self.versions()
        return self / versions[-1] if versions else self

    def new_scratch_folder(self) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"carparc-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._entry(name))
        self._file_system.deleteOnExit(self._entry(name))
        return self / name

    @contextmanager
    def temporary_folder(self) -> Iterator["Folder"]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = f"carparc-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._entry(name))
        try:
            yield self / name
        finally:
            self._file_system.delete(self._entry(name), True)


def read_delivered_files(
    spark: SparkSession, path: str, file_format: str, **options: Any
) -> DataFrame:
    """Read a file or folder as ``text`` or ``binaryFile``, with ``key=value`` partition columns as strings."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"source not found: {path}")
    reader = spark.read.format(file_format).options(**options)
    files = reader.load(str(path))
    data_column_count = {"text": 1, "binaryFile": 4}[file_format]
    partition_fields = [
        StructField(name, StringType()) for name in files.columns[data_column_count:]
    ]
    schema = StructType(files.schema.fields[:data_column_count] + partition_fields)
    return files if schema == files.schema else reader.schema(schema).load(str(path))
