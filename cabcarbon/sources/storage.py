"""Directory listing and small-file I/O on any file system available to the Spark session."""

import re
import uuid
from collections.abc import Container, Iterator
from contextlib import closing
from functools import cached_property
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from cabcarbon.errors import UnexpectedFilesError, MissingInputError

# Matches Spark output: part files, partition directories, marker files and checksums.
SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


class FileEntry(NamedTuple):
    """A file or directory."""

    name: str
    path: str
    is_folder: bool


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wrapper for the Hadoop file system calls that PySpark does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._java_class("org.apache.hadoop.fs.Path")

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)

    @cached_property
    def _parquet_reader(self) -> JavaClass:
        return self._java_class("org.apache.parquet.hadoop.ParquetFileReader")

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str, description: str) -> None:
        """Raise ``MissingInputError`` unless the path exists."""
        if not self.exists(path):
            raise MissingInputError(f"{description} not found: {path}")

    def require_replaceable(self, path: str) -> None:
        """Raise if overwriting the path would delete anything other than Spark output."""
        fs, hadoop_path = self.locate(path)
        if fs.exists(hadoop_path):
            spark_files = fs.globStatus(
                self._path_class(join(escape_glob(path), SPARK_OUTPUT_GLOB))
            )
            if len(spark_files or ()) != len(fs.listStatus(hadoop_path)):
                raise UnexpectedFilesError(
                    f"Not replacing {path}: it holds files of another origin"
                )

    def entry(self, path: str) -> FileEntry:
        """Return the ``FileEntry`` for a path, which must exist."""
        self.require(path, "Input")
        fs, hadoop_path = self.locate(path)
        return FileEntry(
            hadoop_path.getName(),
            str(path),
            fs.getFileStatus(hadoop_path).isDirectory(),
        )

    def children(self, directory: str) -> Iterator[FileEntry]:
        """Yield a directory's immediate children, skipping names that Spark treats as hidden."""
        fs, hadoop_path = self.locate(directory)
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield FileEntry(name, join(directory, name), status.isDirectory())

    def leaves(self, entry: FileEntry) -> list[str]:
        """Recursively list the non-hidden file paths in a directory; for a file, list its own path."""
        if not entry.is_folder:
            return [entry.path]
        return [
            path for child in self.children(entry.path) for path in self.leaves(child)
        ]

    def empty_files(self, directory: str, names: Container[str]) -> Iterator[FileEntry]:
        """Recursively yield zero-byte files matching ``names``, skipping directories that match."""
        for child in self.children(directory):
            if child.name not in names:
                if child.is_folder:
                    yield from self.empty_files(child.path, names)
            elif not child.is_folder:
                fs, hadoop_path = self.locate(child.path)
                if fs.getFileStatus(hadoop_path).getLen() == 0:
                    yield child._replace(path=self.qualified(child.path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def read_text(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return ""
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(path, text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a hidden temp file and renaming it."""
        temp_path = join(path.rpartition("/")[0], f"_{uuid.uuid4().hex}")
        self.write_text(temp_path, text)
        fs, hadoop_path = self.locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(temp_path), hadoop_path
        ):
            raise FileExistsError(f"Another writer has published {path}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(content)

    def parquet_footer_schema(self, path: str) -> str:
        """Return a Parquet file's physical schema as a string, without running a Spark job."""
        footer = self._parquet_reader.readFooter(self._conf, self._path_class(path))
        return footer.getFileMetaData().getSchema().toString()
