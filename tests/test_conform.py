"""Tests for record-level type casting and validation."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estatemirror.model.entities import ACCOUNTS, ALL_TABLES, OBJEKTS, UNITS
from estatemirror.operators.conform import validate_records, typed_column_exprs
from estatemirror.sources.pages import PAGE_SCHEMA
from estatemirror.sources.records import explode_records, build_source_field_exprs
from tests.support.builders import JsonNumber, page, record
from tests.support.compare import assert_same_rows
from tests.support.messy import EDGE_CASE_VALUES
from tests.support.row_by_row import LandedRecord


def conform_and_collect(spark, spec, records):
    pages_df = spark.createDataFrame([page(1, spec, records)], PAGE_SCHEMA)
    validated_df = validate_records(explode_records(pages_df, [spec]), [spec])
    # Typed columns are defined for usable records only.
    validated_df = validated_df.withColumn(
        "texts", F.expr("IF(state = 'usable', texts, NULL)")
    )
    return (
        validated_df.selectExpr(
            "position", "state", "faults", *typed_column_exprs(spec)
        )
        .orderBy("position")
        .collect()
    )


def test_table_specs_have_expected_column_and_foreign_key_counts():
    assert [
        (len(spec.columns), len(spec.loaded), len(spec.foreign_keys))
        for spec in ALL_TABLES
    ] == [
        (101, 78, 1),
        (69, 65, 12),
        (22, 21, 1),
        (15, 15, 3),
    ]


def test_valid_values_are_cast_to_column_types(spark):
    cases = [
        ("wohnflache__c", JsonNumber("57.505"), Decimal("57.51")),
        ("wohnflache__c", JsonNumber("57.50499999999999999999"), Decimal("57.50")),
        ("wohnflache__c", JsonNumber("999.994"), Decimal("999.99")),
        ("wohnflache__c", "-41.5", Decimal("-41.50")),
        ("count_vertrage__c", JsonNumber("12.0"), 12),
        ("count_vertrage__c", JsonNumber("-2.5"), -3),
        ("count_vertrage__c", JsonNumber("1e3"), 1000),
        ("count_vertrage__c", JsonNumber("1e00001"), 10),
        ("count_vertrage__c", JsonNumber("0e99999999999"), 0),
        ("wohnflache__c", JsonNumber("1e-999999999"), Decimal("0.00")),
        ("accounting_id__c", JsonNumber("12.50"), "12.50"),
        ("accounting_id__c", True, "true"),
        ("owner_note__c", '{"a": 1}', '{"a": 1}'),
        ("name", "😀" * 80, "😀" * 80),
        ("name", "a" + " " * 200, "a" + " " * 79),
        ("last_vertrag_start_date__c", "2024-02-29", date(2024, 2, 29)),
        (
            "created_date",
            "2025-03-09T02:30:00.250+0100",
            datetime(2025, 3, 9, 2, 30, 0, 250_000),
        ),
    ]
    rows = conform_and_collect(
        spark,
        UNITS,
        [record(UNITS, "u", **{column: value}) for column, value, _ in cases],
    )
    assert [(row.state, row[column]) for row, (column, _, _) in zip(rows, cases)] == [
        ("usable", c[2]) for c in cases
    ]


def test_invalid_values_report_validation_errors(spark):
    cases = [
        ("wohnflache__c", JsonNumber("999.995"), "not_castable"),
        ("wohnflache__c", JsonNumber("1e999999999"), "not_castable"),
        ("wohnflache__c", JsonNumber("1e2147483647"), "not_castable"),
        ("wohnflache__c", "57,5", "not_castable"),
        ("wohnflache__c", "", "not_castable"),
        ("count_vertrage__c", JsonNumber("2147483648"), "not_castable"),
        ("last_vertrag_start_date__c", "2025-02-29", "not_castable"),
        ("owner_note__c", {"a": 1}, "not_castable"),
        ("name", "ü" * 81, "too_long"),
        ("created_date", None, "null_value"),
    ]
    rows = conform_and_collect(
        spark,
        UNITS,
        [record(UNITS, "u", **{column: value}) for column, value, _ in cases],
    )
    assert [[error[:2] for error in row.faults] for row in rows] == [
        [(column, error_code)] for column, _, error_code in cases
    ]


def test_field_names_are_case_sensitive(spark):
    wrong_case_record = record(UNITS, "u")
    wrong_case_record["bauart__c"] = wrong_case_record.pop("Bauart__c")
    assert conform_and_collect(spark, UNITS, [wrong_case_record])[0].faults == [
        ("bauart__c", "field_missing", None)
    ]


def test_defaults_apply_only_to_columns_not_loaded_from_source(spark):
    (row,) = conform_and_collect(
        spark, ACCOUNTS, [record(ACCOUNTS, "a", is_customer_portal=None)]
    )
    assert (row.is_customer_portal, row.person_do_not_call, row.rating) == (
        None,
        False,
        None,
    )


@pytest.mark.parametrize("spec", [ACCOUNTS, OBJEKTS, UNITS], ids=lambda spec: spec.name)
def test_edge_case_values_match_reference_for_every_column_type(spark, spec):
    columns_by_type = {
        (c.data_type, c.max_length in (None, 18) and c.max_length, c.required): c
        for c in spec.loaded
    }
    months = [f"{year}-{month:02}" for year in (2024, 2100) for month in range(14)]
    days = [f"{month}-{day:02}" for month in months for day in (0, 29, 30, 31, 32)]
    temporal_values = {
        "date": days,
        "timestamp_ntz": [f"{day}T23:59:59.000-0130" for day in days],
    }
    records = [
        record(spec, "x", **{column.name: value})
        for column in columns_by_type.values()
        for value in EDGE_CASE_VALUES + temporal_values.get(column.data_type, [])
    ]
    expected = [
        LandedRecord(page(1, spec), position, spec, raw_record)
        for position, raw_record in enumerate(records)
    ]
    rows = conform_and_collect(spark, spec, records)
    assert_same_rows(
        [(row.position, *error[:2]) for row in rows for error in row.faults],
        [
            (rec.position, column.name, error_code)
            for rec in expected
            for column, error_code in rec.problems.items()
        ],
    )
    assert_same_rows(
        [row[3:] for row in rows if row.state == "usable"],
        [rec.row.values() for rec in expected if rec.usable],
    )


def test_source_field_exprs_deduplicate_names_and_reject_invalid_identifiers():
    assert len(build_source_field_exprs(["Id", "Name", "Id"])) == 2
    with pytest.raises(ValueError):
        build_source_field_exprs(["Id') OR ('"])


def test_wide_record_with_invalid_trailing_field_is_rejected_without_catastrophic_backtracking(
    spark,
):
    string_values = {
        column.name: "text"
        for column in ACCOUNTS.loaded
        if column.data_type == "string"
    }
    rows = conform_and_collect(
        spark,
        ACCOUNTS,
        [record(ACCOUNTS, "a", **string_values, person_last_cu_update_date="never")]
        * 200,
    )
    assert {row.state for row in rows} == {"invalid"}
