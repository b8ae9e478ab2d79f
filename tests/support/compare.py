from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, counting duplicates and ignoring order. Floats are rounded to seven decimals."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_tables_match(
    actual: dict[str, DataFrame], expected: dict[str, dict[str, dict]]
) -> None:
    """Assert that each table matches the reference model's rows (keyed by id) on all of its columns."""
    for name, df in actual.items():
        columns = df.columns
        assert_same_rows(
            df, [[row[column] for column in columns] for row in expected[name].values()]
        )


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in rows
    )
