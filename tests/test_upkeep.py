"""Tests for the tables written by the delete, refresh and repair jobs."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from estatemirror.model.entities import ACCOUNTS, LINKS, OBJEKTS, UNITS
from estatemirror.plans.quality.keys import check_primary_key
from estatemirror.plans.upkeep.deletes import (
    delete_blockers,
    delete_cascade,
    propagate_source_deletes,
    reset_tables,
)
from estatemirror.plans.upkeep.formulas import (
    refresh_building_fields,
    refresh_status_formulas,
)
from estatemirror.plans.upkeep.repairs import repair_stored_rows
from estatemirror.sources.dataset import Dataset
from tests.support.builders import page, record, row
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("job", "specs"),
    [
        (delete_cascade, [OBJEKTS, UNITS, LINKS]),
        (propagate_source_deletes, [ACCOUNTS, OBJEKTS, UNITS, LINKS]),
    ],
)
def test_deletes_exactly_the_reported_rows(spark, messy_dir, tmp_path, job, specs):
    reported = job(spark, messy_dir, output_dir=tmp_path).collect()
    deleted_keys = {
        (table, key) for table, key, reason in reported if reason != "blocked"
    }
    for name, source_df in Dataset(spark, messy_dir).tables(specs).items():
        expected = [
            source_row
            for source_row in source_df.collect()
            if (name, source_row.id) not in deleted_keys
        ]
        assert_same_rows(Dataset(spark, tmp_path)[name], expected)


@pytest.mark.parametrize(
    ("caretaker", "left"), [("a3", ["a3"]), ("a2", ["a1", "a2", "a3"])]
)
def test_accounts_are_deleted_only_if_none_are_blocked(
    spark, tables, tmp_path, caretaker, left
):
    to_delete = [
        row(ACCOUNTS, key, account_source="Import", parent_id="a1")
        for key in ("a1", "a2")
    ]
    accounts = [*to_delete, row(ACCOUNTS, "a3")]
    data_dir = tables(
        accounts=accounts,
        objekts=[row(OBJEKTS, "b1", owner_id="a1", hausmeister__c=caretaker)],
    )
    delete_blockers(spark, data_dir, output_dir=tmp_path)
    assert (
        sorted(account.id for account in Dataset(spark, tmp_path)["accounts"].collect())
        == left
    )


def test_unblocked_reset_truncates_all_tables_and_preserves_columns(
    spark, tables, tmp_path
):
    data_dir = tables(
        accounts=[row(ACCOUNTS, "a1")],
        units=[row(UNITS, "u1")],
        owner_relationships=[
            row(LINKS, "l1", owner__c="a1", unit__c="u1"),
            row(LINKS, "l2", owner__c="nobody"),
        ],
    )
    assert_same_rows(
        reset_tables(spark, data_dir, output_dir=tmp_path),
        [
            ("accounts", 1, 0, 0),
            ("objekts", 0, 0, 0),
            ("units", 1, 0, 0),
            (LINKS.name, 2, 1, 0),
        ],
    )
    assert Dataset(spark, tmp_path)["accounts"].columns == ACCOUNTS.names


def test_null_id_fails_primary_key_check(spark, tables):
    with pytest.raises(
        PySparkException, match="Table units holds 1 rows with a null id"
    ):
        check_primary_key(spark, tables(units=[row(UNITS, None)])).collect()


def test_building_refresh_updates_only_the_sixteen_derived_columns(
    spark, messy_dir, tmp_path
):
    refreshed_cols = refresh_building_fields(
        spark, messy_dir, output_dir=tmp_path
    ).columns[1:]
    written_df = Dataset(spark, tmp_path)["objekts"]
    assert len(refreshed_cols) == 16 and written_df.columns == OBJEKTS.names
    assert_same_rows(
        written_df.drop(*refreshed_cols),
        Dataset(spark, messy_dir)["objekts"].drop(*refreshed_cols),
    )


def test_management_status_and_level_are_derived_from_contracts(spark, tables):
    terms_by_building = {
        "open": [
            ("management", date(2020, 1, 1), None),
            ("SEV", date(2025, 3, 1), date(2025, 3, 1)),
        ],
        "renewed": [
            ("management", date(2020, 1, 1), date(2025, 3, 31)),
            ("management", date(2025, 4, 1), date(2027, 1, 1)),
        ],
        "leaving": [("management", date(2020, 1, 1), date(2025, 3, 31))],
        "coming": [
            ("management", date(2025, 3, 2), None),
            ("management", date(2010, 1, 1), date(2011, 1, 1)),
        ],
        "past": [
            ("management", date(2020, 1, 1), date(2025, 2, 28)),
            ("SEV", date(2020, 1, 1), None),
        ],
        "never": [("management", None, None)],
    }
    contracts = [
        dict(
            id=f"{building}{i}",
            objekt__c=building,
            contract_kind=kind,
            start_date=start,
            end_date=end,
        )
        for building, terms in terms_by_building.items()
        for i, (kind, start, end) in enumerate(terms)
    ]
    buildings = [row(OBJEKTS, key) for key in terms_by_building]
    result_df = refresh_status_formulas(
        spark, tables(objekts=buildings, customer_contracts=contracts)
    )
    assert_same_rows(
        result_df.select("id", "verwaltungsstatus__c", "management_level__c"),
        [
            ("open", "active", "premium"),
            ("renewed", "active", "standard"),
            ("leaving", "notice given", "standard"),
            ("coming", "onboarding", None),
            ("past", "ended", "basic"),
            ("never", None, None),
        ],
    )


def test_city_group_and_manager_lookups_fall_back_to_stored_values(spark, tables):
    view_link = '<a href="/b1" target="_blank">Öffnen</a>'
    buildings = [
        row(
            OBJEKTS,
            "b1",
            address_city="Kiel",
            city_group__c="Nord",
            property_manager__c="Kim",
            view_link__c=view_link,
        ),
        row(
            OBJEKTS,
            "b2",
            address_city=" KIEL",
            city_group__c="Ost",
            property_manager__c="Ali",
            owner_id="left",
        ),
        row(OBJEKTS, "b3", address_city="Ulm", city_group__c="Süd", owner_id="blank"),
        row(OBJEKTS, "b4"),
    ]
    entries = [("Kiel", "Ost"), ("kiel ", "Nord"), ("Kiel", None), (None, "Nirgends")]
    data_dir = tables(
        objekts=buildings,
        users=[{"id": "x", "name": " Kim"}, {"id": "blank", "name": ""}],
        city_groups=[
            {"entry_id": n, "city": city, "city_group": group}
            for n, (city, group) in enumerate(entries)
        ],
    )
    refreshed_df = refresh_status_formulas(spark, data_dir)
    assert_same_rows(
        refreshed_df.select(
            "city_group__c", "property_manager__c", "stale_columns", "not_recomputed"
        ),
        [
            ("Nord", "Kim", "", ""),
            ("Nord", "Ali", "city_group__c,view_link__c", "property_manager__c"),
            ("Süd", None, "view_link__c", "city_group__c,property_manager__c"),
            (None, "Kim", "property_manager__c,view_link__c", "city_group__c"),
        ],
    )


def test_repair_overwrites_exactly_the_loaded_columns_and_is_idempotent(
    spark, tables, tmp_path
):
    stored = row(
        OBJEKTS, "b1", address_city="Kiel", anzahl_we__c=3, total_vertrage__c=5
    )
    data_dir = tables(
        objekts=[stored],
        api_pages=[page(1, OBJEKTS, [record(OBJEKTS, "b1", address_city="Ulm")])],
    )
    for outcome in ("repaired", "current"):
        assert (
            repair_stored_rows(spark, data_dir, output_dir=tmp_path).first().outcome
            == outcome
        )
        repaired_df = Dataset(spark, tmp_path)["objekts"].select(
            "address_city", "anzahl_we__c", "total_vertrage__c"
        )
        assert_same_rows(repaired_df, [("Ulm", None, 5)])
