"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from cabcarbon.sources.scratch import materialize
from cabcarbon.sources.storage import join

NUM_SALTS = 64

# Number of low bits that monotonically_increasing_id uses for the row position in a partition.
POSITION_BITS = 33


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots and spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _join_on_doc_id(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    id_col = unique_column_name(docs_df, "listed_id")
    right_df = broadcast_if_small(ids_df.select(F.col("doc_id").alias(id_col)))
    return docs_df.join(right_df, F.col("doc_id").eqNullSafe(F.col(id_col)), how)


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in the materialized ``ids_df`` (null-safe semi join)."""
    return _join_on_doc_id(docs_df, ids_df, "left_semi")


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in the materialized ``ids_df`` (null-safe anti join)."""
    return _join_on_doc_id(docs_df, ids_df, "left_anti")


def _salt(column: str) -> Column:
    return F.pmod(F.hash(column), F.lit(NUM_SALTS))


def join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    salt_by: str = "doc_id",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join a materialized table with one row per group, such as a source or language.

    The join is null-safe. ``groups_df`` is broadcast if it has at most ``row_limit`` rows.
    Otherwise it is replicated once per salt to spread skewed keys across tasks.
    """
    right_keys = {key: unique_column_name(df, f"group_{key}") for key in keys}
    salt_col = unique_column_name(df, "group_salt")
    groups_df = groups_df.withColumnsRenamed(right_keys)
    conditions = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    if groups_df.count() <= row_limit:
        groups_df = F.broadcast(groups_df)
    else:
        groups_df = groups_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        conditions.append(_salt(salt_by) == F.col(salt_col))
    return df.join(groups_df, conditions, "left").drop(salt_col, *right_keys.values())


def salt_bitmask(salt_by: str) -> Column:
    """Aggregate the salts present in a group into a bitmask for ``join_salted``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_by))
    return F.bit_or(bit).alias("salts")


def join_salted(
    df: DataFrame, agg_df: DataFrame, key: str, salt_by: str, how: str
) -> DataFrame:
    """Join ``df`` to its own aggregates on a salted key. ``agg_df`` must include ``salt_bitmask``.

    Salting spreads skewed keys across tasks. Aggregates are replicated only for the salts in use,
    so a small group gets at most one copy per row.
    """
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    salted_df = agg_df.withColumn("salt", F.explode(used_salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(salted_df, [key, "salt"], how)
        .drop("salt")
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, is_large: bool = False
) -> DataFrame:
    """Add a zero-based global row number without an unpartitioned window over all rows.

    Rows are range-partitioned, sorted in parallel and materialized. The row number is the position
    within the partition plus the row counts of all preceding ones (one count per shuffle
    partition). Set ``is_large`` for rows with full texts to materialize with stronger compression.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumn(name, F.monotonically_increasing_id())
    staged_df = materialize(indexed_df, "numbered", is_large)
    partition_id = F.shiftright(name, POSITION_BITS)
    part_col = unique_column_name(staged_df, "range")
    offset_col = unique_column_name(staged_df, "shift")
    preceding_rows = F.sum("count").over(Window.orderBy(part_col)) - F.col("count")
    offsets_df = (
        staged_df.groupBy(partition_id.alias(part_col))
        .count()
        .select(
            part_col,
            (preceding_rows - F.shiftleft(part_col, POSITION_BITS)).alias(offset_col),
        )
    )
    joined_df = staged_df.join(F.broadcast(offsets_df), partition_id == F.col(part_col))
    return joined_df.withColumn(name, F.col(name) + F.col(offset_col)).drop(
        part_col, offset_col
    )
