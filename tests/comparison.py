"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import json
import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from shelfrank.operators.index import SearchIndex


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_duckdb_query(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(
        _with_parsed_facets(df.collect(), columns),
        _with_parsed_facets(expected, columns),
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def assert_same_index(index: SearchIndex, products: DataFrame) -> None:
    """Assert that an index matches a full rebuild from ``products``."""
    rebuilt = SearchIndex.of(products, index.analyzer)
    assert index.corpus == rebuilt.corpus
    for table in ("documents", "postings", "terms"):
        assert_same_rows(getattr(index, table), getattr(rebuilt, table))


def _with_parsed_facets(rows, columns):
    """Parse the ``facet_groups`` JSON so that comparisons ignore its formatting."""
    return [
        [
            json.loads(value) if column == "facet_groups" and value else value
            for column, value in zip(columns, row)
        ]
        for row in rows
    ]


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, (float, list, dict))])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
