"""Path operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

# These object stores rename a directory by copying each file, so a reader could see a partial write.
_OBJECT_STORE_SCHEMES = frozenset("cos cosn gs oss s3 s3a s3n swift wasb wasbs".split())


@dataclass(frozen=True)
class SharedPath:
    """A Hadoop path for managing directories and small metadata files. Spark reads and writes the data itself."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolved
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        fs, path = self._resolved
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def is_local(self) -> bool:
        """Return whether the path is on a locally mounted file system."""
        fs, _ = self._resolved
        return fs.getUri().getScheme() == "file"

    def make_folder(self) -> SharedPath:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolved
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        fs, path = self._resolved
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._resolved
        return fs.getContentSummary(path).getLength()

    def draft(self) -> SharedPath:
        """Return a unique staging path in this directory, hidden from Spark readers until it is published."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: SharedPath) -> None:
        """Atomically rename this file or directory to ``target``, which must not already exist."""
        fs, source = self._resolved
        _, destination = target._resolved
        if fs.getUri().getScheme() in _OBJECT_STORE_SCHEMES:
            raise ValueError(
                f"{target.uri} is in a store without atomic renames; keep work folders on one that has them"
            )
        if fs.exists(destination):
            raise FileExistsError(target.uri)
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not publish {self.uri} as {target.uri}")

    def write_text(self, text: str) -> None:
        """Atomically create a new file containing ``text``."""
        staging_file = SharedPath(self.spark, self.uri.rpartition("/")[0]).draft()
        fs, path = staging_file._resolved
        with closing(fs.create(path, False)) as output_stream:
            output_stream.write(bytearray(text.encode()))
        staging_file.publish_as(self)

    def read_text(self) -> str:
        """Read a small file into a string."""
        fs, path = self._resolved
        with closing(fs.open(path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    @cached_property
    def _resolved(self) -> tuple[Any, Any]:
        """Hadoop's ``FileSystem`` and ``Path`` objects, for which PySpark has no wrapper."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
