"""Helpers for inspecting Spark physical plans."""

import io
import time
from collections.abc import Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final adaptive query execution (AQE) plan."""
    df.toArrow()
    return get_explain_output(df).partition("== Initial Plan ==")[0]


def fail_if_buffered(df: DataFrame, output_dir: Path) -> DataFrame:
    """Wrap ``df`` so a write to ``output_dir`` fails if a task reads all rows before opening a part file."""
    existing_files = set(output_dir.rglob("part-*"))

    def check_incremental_write(batches):
        num_batches = 0
        part_glob = f"part-{TaskContext.get().partitionId():05d}-*"
        for batch in batches:
            num_batches += 1
            yield batch
        deadline = time.monotonic() + 20
        # The last batch may still be buffered, so only require a part file after multiple batches.
        while (
            num_batches > 1
            and output_dir.exists()
            and set(output_dir.rglob(part_glob)) <= existing_files
        ):
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds all its rows")
            time.sleep(0.05)

    return df.mapInArrow(check_incremental_write, df.schema)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run a query and count the rows written by all shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return row_count + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
