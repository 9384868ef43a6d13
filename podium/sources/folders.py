"""Access to folders on shared storage from the driver and from Python tasks."""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import BinaryIO
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# Excludes names starting with "." or "_", which Spark treats as hidden.
_VISIBLE_GLOB = "[^._]*"


class Folder:
    """Driver-side listing and small-file I/O using Spark's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI. Paths without a scheme use the cluster's default file system."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.isDirectory(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def size(self) -> int:
        return self._files.getContentSummary(self._root).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def count(self, pattern: str = _VISIBLE_GLOB) -> int:
        """Return the number of entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = _VISIBLE_GLOB) -> list[str]:
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def read_last(self, pattern: str) -> bytes | None:
        """Read the matching file whose name sorts last, or return None if nothing matches."""
        if not (matches := self._matches(pattern)):
            return None
        with closing(self._files.open(matches[-1].getPath())) as stream:
            return stream.readAllBytes()

    def write_new(self, name: str, content: bytes) -> None:
        """Atomically write a new file. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        final_path = self._child(name)
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())

    def move_to(self, path: str) -> None:
        """Move the folder within the same file system. The destination must not exist."""
        destination = self._new_path(path)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._root, destination
        ):
            raise FileExistsError(path)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._root, name)

    def _matches(self, pattern: str) -> list[JavaObject]:
        return self._files.globStatus(self._child(pattern)) or []


class TaskFolder:
    """Executor-side file I/O using Arrow's file systems, since Python tasks cannot use Hadoop's."""

    def __init__(self, uri: str):
        uri = re.sub(r"^s3[an]:", "s3:", uri)
        self._files, self._root = fs.FileSystem.from_uri(quote(uri, safe=":/@"))

    def entries(self, subfolder: str) -> list[tuple[str, int | None]]:
        """List a subfolder's non-hidden entries as (relative path, size). Folders have size None."""
        file_infos = self._files.get_file_info(
            fs.FileSelector(posixpath.join(self._root, subfolder))
        )
        visible_entries = (
            entry for entry in file_infos if not entry.base_name.startswith((".", "_"))
        )
        return sorted(
            (posixpath.join(subfolder, e.base_name), e.size) for e in visible_entries
        )

    def open(self, name: str) -> BinaryIO:
        file = self._files.open_input_file(f"{self._root}/{name}")
        return io.BufferedReader(file, min(file.size() + 1, 1 << 20))

    def put(self, name: str, content: bytes) -> None:
        with self.writing(name) as stream:
            stream.write(content)

    @contextmanager
    def writing(self, name: str) -> Iterator[BinaryIO]:
        """Yield a stream to a temporary file that is published atomically on success."""
        temp_path = f"{self._root}/.{uuid.uuid4().hex}"
        with self._files.open_output_stream(
            temp_path, None, buffer_size=1 << 16
        ) as stream:
            yield stream
        self._files.move(temp_path, f"{self._root}/{name}")
