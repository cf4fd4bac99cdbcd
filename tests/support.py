"""Test helpers for running reference SQL and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from ebbwatch.plans.sql import load_statement


def execute_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in `data_dir` with DuckDB and return the column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def run_named_query(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = execute_query(load_statement(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    columns, rows = execute_query(sql, data_dir)
    assert df.columns == columns
    assert rows, "an empty result would prove nothing"
    assert_same_rows(df, rows, tolerance)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates. Null and NaN are distinct."""
    actual, expected = (
        sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        equal = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert equal, f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows read by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


def _to_tuples(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        return list(zip(*[values.to_pylist() for values in table.toArrow().columns]))
    return [tuple(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(v) for v in row if v is not None and not isinstance(v, float)]
    return non_floats, [
        f"{v + 0.0:.9e}" if isinstance(v, float) else str(v is None) for v in row
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
