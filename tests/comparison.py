"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, directory: str | Path) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in ``directory`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            source = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {source}")
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, then by the float columns at single precision."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    sort_keys = exact_columns + [column.cast(pa.float32()) for column in float_columns]
    names = [str(position) for position in range(len(sort_keys))]
    indices = pc.sort_indices(
        pa.table(sort_keys, names), [(name, "ascending") for name in names]
    )
    return table.take(indices)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    actual, expected = (
        _sort_rows(result.toArrow() if isinstance(result, DataFrame) else result)
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name
