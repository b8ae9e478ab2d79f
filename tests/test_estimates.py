"""Tests that approximate and predictive jobs stay within their documented error bounds."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from estatemirror.model.entities import UNIT_TYPES, UNITS
from estatemirror.plans.quality import profiles
from estatemirror.plans.upkeep.imputation import predict_unit_type
from tests.support.builders import row
from tests.support.compare import assert_same_rows
from tests.support.row_by_row import group_by, model_of


@pytest.fixture(params=["larger", "messy", "empty"])
def data_dir(request, sample_dir) -> str:
    """Return each test dataset directory, including a larger sample because sketches are exact on tiny inputs."""
    if request.param == "larger":
        return str(Path(sample_dir).with_name("sf0.1"))
    return request.getfixturevalue(f"{request.param}_dir")


def assert_quantiles(rows, groups: dict, percentiles):
    expected = [
        (key, percentile, len(values))
        for key, values in groups.items()
        for percentile in percentiles
    ]
    assert_same_rows([r[:3] for r in rows], expected)
    for key, percentile, size, estimate in rows:
        assert estimate in groups[key]
        assert (
            sum(value < estimate for value in groups[key]) * 100
            <= (percentile + 1) * size
        )
        assert (
            sum(value <= estimate for value in groups[key]) * 100
            >= (percentile - 1) * size
        )


def count_non_null_values(
    data_dir: str, columns_by_table: dict
) -> dict[tuple[str, str], Counter]:
    read_table = model_of(data_dir).read
    return {
        (table, column): Counter(
            r[column] for r in read_table(table) if r[column] is not None
        )
        for table, columns in columns_by_table.items()
        for column in columns
    }


def test_key_cardinality(spark, data_dir):
    exact_counts = count_non_null_values(data_dir, profiles.INDEXED_COLUMNS)
    rows = profiles.approx_key_cardinality(spark, data_dir).collect()
    assert_same_rows(
        [r[:3] for r in rows],
        [(*column, counts.total()) for column, counts in exact_counts.items()],
    )
    for table, column_name, _, estimate in rows:
        distinct_count = len(exact_counts[table, column_name])
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_heavy_keys(spark, data_dir):
    exact_counts = count_non_null_values(data_dir, profiles.SKEW_PRONE_COLUMNS)
    rows = profiles.approx_heavy_keys(spark, data_dir).collect()
    totals = {column: counts.total() for column, counts in exact_counts.items()}
    heavy_keys = {
        (*column, key)
        for column in exact_counts
        for key, count in exact_counts[column].items()
        if count * 100 >= totals[column]
    }
    assert heavy_keys <= {r[:3] for r in rows}
    for table, column_name, key, total, estimate in rows:
        counts = exact_counts[table, column_name]
        assert total == counts.total() and counts[key] >= 0.005 * total >= abs(
            estimate - counts[key]
        )


def test_area_quantiles(spark, data_dir):
    units = [
        u
        for u in model_of(data_dir).read("units")
        if None not in (u["type_of_unit__c"], u["wohnflache__c"])
    ]
    units_by_type = group_by(units, lambda unit: unit["type_of_unit__c"])
    areas = {
        unit_type: [unit["wohnflache__c"] for unit in group]
        for unit_type, group in units_by_type.items()
    }
    assert_quantiles(
        profiles.approx_area_quantiles(spark, data_dir).collect(),
        areas,
        (5, 25, 50, 75, 95),
    )


def test_sync_lag_quantiles(spark, data_dir):
    changes = group_by(
        model_of(data_dir).usable(), lambda r: (r.table, r.id, r.modified_at)
    )
    lags = {}
    for (table, _, modified_at), records in changes.items():
        if modified_at > datetime(2025, 3, 1, 2):
            lag = min(record.fetched_at for record in records) - modified_at
            lags.setdefault(table, []).append(int(lag / timedelta(milliseconds=1)))
    assert_quantiles(
        profiles.approx_sync_lag_quantiles(spark, data_dir).collect(),
        lags,
        (50, 90, 99),
    )


def test_unit_type_accuracy_meets_floor_area_baseline(spark, data_dir):
    def assign_subset(unit):
        if unit["type_of_unit__c"] not in UNIT_TYPES:
            return "unlabelled"
        return "training" if unit["created_date"].second % 5 else "held_out"

    def get_area_bucket(unit):
        return None if unit["wohnflache__c"] is None else unit["wohnflache__c"] // 10

    units = model_of(data_dir).read("units")
    subsets = group_by(units, assign_subset)
    rows = predict_unit_type(spark, data_dir).collect()
    assert_same_rows(
        [r[:3] for r in rows],
        [(u["id"], "held_out", u["type_of_unit__c"]) for u in subsets["held_out"]]
        + [(u["id"], "unlabelled", None) for u in subsets["unlabelled"]],
    )
    assert {r.predicted_type for r in rows} <= (
        set(UNIT_TYPES) if subsets["training"] else {None}
    )
    if len(subsets["held_out"]) >= 200:
        training_counts = Counter(
            (get_area_bucket(u), u["type_of_unit__c"]) for u in subsets["training"]
        )
        held_out = subsets["held_out"]
        baseline_correct = sum(
            max(
                UNIT_TYPES,
                key=lambda unit_type: training_counts[get_area_bucket(u), unit_type],
            )
            == u["type_of_unit__c"]
            for u in held_out
        )
        assert sum(r.predicted_type == r.actual_type for r in rows) >= baseline_correct


def test_held_out_labels_do_not_leak_into_training(spark, tables):
    def make_unit(unit_id, unit_type, area, second):
        created_at = datetime(2020, 1, 1, 0, 0, second)
        return row(
            UNITS,
            unit_id,
            name="Einheit",
            type_of_unit__c=unit_type,
            wohnflache__c=Decimal(area),
            created_date=created_at,
        )

    training_rows = [
        make_unit("t1", "parking", 12, 2),
        make_unit("t2", "storage", 3, 3),
        make_unit("t3", "storage", 3, 1),
    ]
    for label in ("apartment", "storage"):
        inference_rows = [make_unit(f"h{i}", label, 12, 5) for i in range(5)] + [
            make_unit("open", "Storage ", 3, 5)
        ]
        predictions_df = predict_unit_type(
            spark, tables(units=training_rows + inference_rows)
        ).select("subset", "predicted_type")
        assert_same_rows(
            predictions_df, [("held_out", "parking")] * 5 + [("unlabelled", "storage")]
        )
