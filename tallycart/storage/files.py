"""Directory and marker file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallycart.errors import OutputExistsError

COMPLETE_MARKER = "_COMPLETE"

_COPY_BUFFER_BYTES = 1 << 20
_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs."""
    return posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class ManagedPath:
    """A path generated by this run. ``remove`` deletes it recursively; unmanaged paths are never deleted."""

    path: str
    remove: Callable[[], object]


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> str:
        """Create a directory and any missing parents, and return its ``qualified`` path."""
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")
        return self.qualified(path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file that must not exist yet."""
        self.concatenate(path, text, [])

    def concatenate(self, path: str, header: str, part_paths: Iterable[str]) -> None:
        """Concatenate a header and the given files into a new file, using a fixed-size buffer."""
        with closing(self._system.create(self._path(path), False)) as target:
            target.write(header.encode())
            for part_path in part_paths:
                with closing(self._system.open(self._path(part_path))) as source:
                    self._hadoop.io.IOUtils.copyBytes(
                        source, target, _COPY_BUFFER_BYTES
                    )

    def claim(self, parent: str, prefix: str) -> ManagedPath:
        """Allocate a unique managed path under ``parent``."""
        path = make_unique_path(parent, prefix)
        return ManagedPath(path, lambda: self._system.delete(self._path(path), True))

    @contextmanager
    def temporary(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a temporary path under ``parent`` and delete it on exit."""
        managed_path = self.claim(parent, prefix)
        try:
            yield managed_path.path
        finally:
            managed_path.remove()

    @contextmanager
    def staged(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path that is renamed to ``path`` on success and deleted on failure."""
        self._refuse_existing(path)
        with self.temporary(
            posixpath.dirname(path.rstrip("/")), "_staging"
        ) as staging_dir:
            # Spark skips directories with hidden names, so stage the content one level down.
            content_path = f"{staging_dir}/content"
            yield content_path
            self._rename_to_new(content_path, path)

    @contextmanager
    def assembling(self, path: str, header: str) -> Iterator[str]:
        """Yield a hidden directory for part files; on success, merge ``header`` and the parts into a new file ``path``.

        Uses native concatenation where supported, such as on HDFS, and falls back to copying the bytes.
        """
        with self.temporary(posixpath.dirname(path), "_pieces") as parts_dir:
            yield parts_dir
            # Part numbers are zero-padded to only five digits, so longer names must sort last.
            part_paths = [
                f"{parts_dir}/{name}" for name in sorted(self.names(parts_dir), key=len)
            ]
            if merged_path := self._splice(parts_dir, header, part_paths):
                self._rename_to_new(merged_path, path)
            else:
                self.concatenate(path, header, part_paths)

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path for a file that overwrites ``path`` only if the block succeeds."""
        if (
            self.exists(path)
            and not self._system.getFileStatus(self._path(path)).isFile()
        ):
            raise OutputExistsError(f"{path} is a folder")
        with self.temporary(posixpath.dirname(path), "_staging") as staging_dir:
            content_path = f"{staging_dir}/content"
            yield content_path
            rename_options = SparkContext._gateway.new_array(
                self._hadoop.fs.Options.Rename, 1
            )
            rename_options[0] = self._hadoop.fs.Options.Rename.OVERWRITE
            file_context = self._hadoop.fs.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            file_context.rename(
                self._path(self.qualified(content_path)),
                self._path(self.qualified(path)),
                rename_options,
            )

    def _splice(self, folder: str, header: str, part_paths: list[str]) -> str | None:
        """Natively concatenate the header and part files within the temporary directory ``folder``.

        Return the merged file's path, or None if the file system does not support or rejects the operation.
        """
        if not self._system.hasPathCapability(self._path(folder), _CONCAT_CAPABILITY):
            return None
        # Some file systems append to the target and others overwrite it, so start with an empty target.
        merged_path = f"{folder}/joined"
        header_path = f"{folder}/header"
        self.write_text(merged_path, "")
        self.write_text(header_path, header)
        # HDFS rejects empty source files.
        non_empty_parts = [
            part
            for part in map(self._path, [header_path, *part_paths])
            if self._system.getFileStatus(part).getLen()
        ]
        sources = SparkContext._gateway.new_array(self._path, len(non_empty_parts))
        for index, part in enumerate(non_empty_parts):
            sources[index] = part
        try:
            self._system.concat(self._path(merged_path), sources)
        except (Py4JJavaError, PySparkException):
            # HDFS advertises concat support even where it rejects the call, such as in an encryption zone.
            return None
        return merged_path

    def _rename_to_new(self, source: str, path: str) -> None:
        self._refuse_existing(path)
        if not self._system.rename(self._path(source), self._path(path)):
            raise OSError(f"could not rename {source} to {path}")

    def _refuse_existing(self, path: str) -> None:
        if self.exists(path):
            raise OutputExistsError(f"{path} already exists")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory, then publish it as the new ``folder`` and write a completion marker.

    The marker is written last because object stores rename directories file by file rather than atomically.
    """
    fs = FileSystem(spark, folder)
    with fs.staged(folder) as staging_dir:
        yield staging_dir
    fs.write_text(f"{folder}/{COMPLETE_MARKER}", "")


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the completion marker written by ``publishing``."""
    return FileSystem(spark, folder).exists(f"{folder}/{COMPLETE_MARKER}")
