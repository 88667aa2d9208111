"""Read and write operations for path-based Parquet tables.

Every change is an ordinary Spark write. Each table assumes a single writer at a time.
"""

import dataclasses
import secrets
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DataType, StructType

from cabcarbon import schemas
from cabcarbon.errors import IncompleteWriteError
from cabcarbon.sources.lineage import Lineage, LineageRecord
from cabcarbon.sources.literals import create_literal_df
from cabcarbon.sources.splits import read_in_small_splits, enable_concurrent_writers
from cabcarbon.sources.storage import Storage, join, escape_glob

SUCCESS_FILE = "_SUCCESS"
SUCCESS_FILE_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"
REWRITE_PENDING = "pending"
REWRITE_FINISHED = "finished"
LARGE_TABLE_CODEC = "zstd"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class LayoutColumn(NamedTuple):
    """A column derived at write time, used only for partitioning or sorting."""

    name: str
    data_type: DataType
    value: Callable[[], Column]


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet table. If no ``schema`` is declared, it uses the schema of the last write.

    A table is readable once a write has completed. A log table grows incrementally and is valid at
    any point, so it is always readable. A tracked table records its ``lineage`` and cannot be read
    once an upstream table has changed. A large table uses stronger compression, is read in small
    splits, and is written without sorting unless ``sort_by`` is set.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    layout_columns: tuple[LayoutColumn, ...] = ()
    is_log: bool = False
    is_tracked: bool = False
    is_large: bool = False

    @property
    def name(self) -> str:
        """The name of the table's directory."""
        return self.path.rsplit("/", 1)[-1]

    @property
    def stored_schema(self) -> StructType:
        """The declared columns followed by the layout columns."""
        layout_types = {column.name: column.data_type for column in self.layout_columns}
        return schemas.schema(self.schema, **layout_types)

    @property
    def lineage(self) -> Lineage:
        """The versions of this table and its inputs."""
        return Lineage(self._storage, self.path)

    @property
    def untracked(self) -> Self:
        """This table with tracking disabled, for jobs that manage lineage themselves."""
        return dataclasses.replace(self, is_tracked=False)

    @contextmanager
    def rebuilding(
        self, inputs: Iterable["Table"] = (), settings: object = ""
    ) -> Iterator[Self]:
        """Rebuild the table in a ``with`` block. Other jobs can read it once the block completes."""
        input_versions = {
            self.lineage.key_of(t.lineage): t.lineage.read().version for t in inputs
        }
        record = LineageRecord(inputs=input_versions, settings=repr(settings))
        self._storage.require_replaceable(self.path)
        self.lineage.write(dataclasses.replace(record, is_finished=False))
        yield self.untracked
        self.lineage.write(record)

    def is_current(self, settings: object) -> bool:
        """Return whether the table was built with these settings from the current input versions."""
        return (
            self.lineage.read().settings == repr(settings)
            and not self.lineage.problem()
        )

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._storage.exists(self.path) or self._rewrite_is_pending()

    def require_settled(self) -> None:
        """Raise if the table has a pending rewrite or is missing, partially written or stale."""
        self._refuse_if_rewrite_is_pending()
        self._storage.require(self.path, f"Table {self.name}")
        if not self.is_log and not self._storage.exists(join(self.path, SUCCESS_FILE)):
            raise IncompleteWriteError(
                f"The job that writes {self.path} did not finish"
            )
        if self.is_tracked and (lineage_error := self.lineage.problem()):
            raise lineage_error

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the table. ``where`` may reference layout columns to skip files and pages."""
        if self._rewrite_is_pending():
            return self._staging().read(where)
        self.require_settled()
        df = (
            read_in_small_splits(self.spark, self._scan)
            if self.is_large
            else self._scan(self.spark)
        )
        if where is not None:
            df = df.filter(where)
        return (
            df.selectExpr(*map(_quote_identifier, self.schema.names))
            if self.schema
            else df
        )

    def read_or_empty(self, where: Column | None = None) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist."""
        return (
            self.read(where)
            if self.exists()
            else create_literal_df(self.spark, [], self.schema)
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not read from this table."""
        if self.is_tracked:
            self.lineage.write(LineageRecord())
        self._overwrite(df)
        if self._rewrite_is_pending():
            self._close_rewrite()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        self.write(df)
        return dataclasses.replace(self, schema=self.schema or df.schema).read()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table.

        Hadoop's committer commits all task output in its working directory, including leftovers from
        an earlier killed job. A random attempt ID gives each append a fresh directory.
        """
        self._refuse_if_rewrite_is_pending()
        self._note_change()
        writer = self._writer(df).option(ATTEMPT_OPTION, secrets.randbelow(2**31))
        self._save(writer.mode("append"), df.sparkSession)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._refuse_if_rewrite_is_pending()
        self._note_change()
        self._overwrite(df, partitions="dynamic")
        self._storage.write_text(join(self.path, SUCCESS_FILE), "")

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the table in place. Safe to interrupt at any point.

        The result is first written to a sibling staging table. From the end of that write until the
        data is copied back, a marker file redirects readers to staging and tells the next rewrite
        to finish the copy. Unlike a directory rename, the copy runs on the executors and can be
        retried on any file system. The staging table is truncated afterwards.
        """
        self._staging()._overwrite(transform(self.settled()))
        self._note_change()
        self._storage.write_text(self._marker_path(), REWRITE_PENDING)
        self._finish_rewrite()
        return self.read()

    def settled(self) -> DataFrame:
        """Complete any interrupted rewrite, then read the table."""
        if self._rewrite_is_pending():
            self._finish_rewrite()
        return self.read()

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark)

    def _scan(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(self.stored_schema) if self.schema else spark.read
        return reader.parquet(escape_glob(self.path))

    def _note_change(self) -> None:
        if self.is_tracked:
            self.lineage.note_change()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.schema:
            df = df.selectExpr(*self.schema.names)
            fields_to_cast = [
                f for f in self.schema if f.dataType != df.schema[f.name].dataType
            ]
            df = df.withColumns(
                {f.name: df[f.name].cast(f.dataType) for f in fields_to_cast}
            )
        for column in self.layout_columns:
            df = df.withColumn(column.name, column.value())
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option(SUCCESS_FILE_OPTION, True).partitionBy(
            *self.partition_by
        )
        return (
            writer.option("compression", LARGE_TABLE_CODEC) if self.is_large else writer
        )

    def _overwrite(self, df: DataFrame, partitions: str = "static") -> None:
        self._storage.require_replaceable(self.path)
        writer = self._writer(df).option("partitionOverwriteMode", partitions)
        self._save(writer.mode("overwrite"), df.sparkSession)

    def _save(self, writer: DataFrameWriter, spark: SparkSession) -> None:
        with (
            enable_concurrent_writers(spark)
            if self.is_large and not self.sort_by
            else nullcontext()
        ):
            writer.parquet(self.path)

    def _staging(self) -> Self:
        return dataclasses.replace(self.untracked, path=f"{self.path}.staging")

    def _marker_path(self) -> str:
        return f"{self.path}.rewrite"

    def _rewrite_is_pending(self) -> bool:
        return self._storage.read_text(self._marker_path()) == REWRITE_PENDING

    def _refuse_if_rewrite_is_pending(self) -> None:
        if self._rewrite_is_pending():
            raise IncompleteWriteError(
                f"Run the interrupted rewrite of {self.path} again first"
            )

    def _finish_rewrite(self) -> None:
        self._overwrite(self._staging().read())
        self._close_rewrite()

    def _close_rewrite(self) -> None:
        self._storage.write_text(self._marker_path(), REWRITE_FINISHED)
        self._staging()._overwrite(
            create_literal_df(self.spark, [], self.schema or self.read().schema)
        )
