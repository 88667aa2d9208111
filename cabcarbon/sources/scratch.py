"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cabcarbon.errors import CabCarbonError
from cabcarbon.sources.storage import Storage, join
from cabcarbon.sources.table import Table

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It may be left unconfigured only in local mode, which falls back to a temporary directory that
    is deleted, along with its checkpoints, on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise CabCarbonError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cabcarbon-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subdirectory of the checkpoint directory that is deleted on exit."""
    scratch_dir = join(shared_folder(spark), f"cabcarbon-{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = Storage(spark).locate(scratch_dir)
    fs.mkdirs(hadoop_path)

    @atexit.register
    def delete_scratch_dir() -> None:
        with suppress(Py4JError, ConnectionError):
            fs.delete(hadoop_path, True)

    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, such as a summary or iteration step, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str, is_large: bool = False) -> DataFrame:
    """Write an intermediate result to Parquet so that later passes benefit from column pruning.

    Set ``is_large`` (see ``Table``) when the result is about as large as the job's full input.
    """
    spark = df.sparkSession
    path = join(create_scratch_folder(spark, label), "rows")
    return Table(spark, path, is_large=is_large).replace(df)
