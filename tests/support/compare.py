"""Order-insensitive result comparison. Values must match exactly, except for a tolerance on doubles."""

import math
from pathlib import Path

import duckdb

from tradegrid import plans

QUERIES = plans.discover_queries()
QUERIES_WITH_SQL = sorted(
    path.stem for path in (Path(plans.__file__).parent / "sql").glob("*.sql")
)


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df, *columns) -> list[tuple]:
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _row_sort_key(row):
    """Sort by exact-typed values first, so floating-point error cannot misalign the compared rows."""
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    null_mask = [value is None for value in row]
    return null_mask, [value for value in exact_values if value is not None], repr(row)


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    has_float = isinstance(left, float) or isinstance(right, float)
    both_non_null = left is not None and right is not None
    return (
        has_float
        and both_non_null
        and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    )


def assert_rows_equal(actual, expected) -> None:
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] + expected[len(actual) :]
    )[:3]


def run_sql(sql: str, data_dir):
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            source_path = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.read_parquet(str(source_path)).create_view(table_path.stem)
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir) -> list[tuple]:
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(result_df, query_name: str, data_dir) -> None:
    expected = run_sql(plans.expected_sql(query_name), data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, _to_tuples(expected))
