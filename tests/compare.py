"""Compare results with DuckDB or with rows written out in a test."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB over the tables of an input folder."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns, types and rows, in any row order, with doubles equal up to rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    doubles = [field.name for field in actual.schema if field.type == pa.float64()]
    exact = [name for name in actual.column_names if name not in doubles]
    order = [(name, "ascending") for name in exact + doubles]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in exact:
        assert actual[name].equals(expected[name]), name
    for name in doubles:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-10, 1e-11, err_msg=name
        )


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str | Path) -> None:
    """The frame holds what the statement returns, and that is not nothing."""
    expected = run_sql(sql, input_dir)
    assert expected.num_rows > 0
    assert_tables_equal(df.toArrow(), expected)


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """The frame holds these rows in any order, with doubles equal to six decimals."""
    actual = sorted((tuple(row) for row in df.collect()), key=_nulls_first_sort_key)
    assert actual == [
        tuple(map(_approx_if_float, row))
        for row in sorted(expected, key=_nulls_first_sort_key)
    ]


def values(df: DataFrame, col: str, *order: str) -> list:
    """One column as a list, sorted by the given columns."""
    return [
        row[col]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order])
    ]


def measure_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Compute a frame, and tell how many rows each of its shuffles wrote."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, abs=1e-6, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _nulls_first_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
