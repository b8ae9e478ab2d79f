"""Tests for relational database loads, using an embedded database instead of a server."""

from decimal import Decimal

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from estatemirror.model.entities import ACCOUNTS, OBJEKTS, SYNCED_TABLES, UNITS
from estatemirror.plans.loads.runs import reset_and_reload
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.database import URL_CONF_KEY, Database, embedded_database
from estatemirror.sync.delivery import deliver
from tests.support.builders import page, record, row, run
from tests.support.compare import assert_same_rows


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        embedded_db.create_table(UNITS)
        yield embedded_db


def units(spark, *rows):
    return spark.createDataFrame(list(rows), UNITS.ddl)


def test_values_round_trip_unchanged(spark, database):
    edge_cases = {
        "name": "😀" * 255,
        "description": "ü " * 40_000,
        "first_name": " a ",
        "last_name": "",
    }
    edge_cases |= {"is_customer_portal": True}
    edge_cases |= {
        "account_balance": Decimal(10**18 - 1),
        "billing_latitude": Decimal("-0.0000001"),
    }
    accounts_df = spark.createDataFrame(
        [row(ACCOUNTS, "a", **edge_cases), row(ACCOUNTS, "A")], ACCOUNTS.ddl
    )
    database.create_table(ACCOUNTS)
    database.upsert(ACCOUNTS, accounts_df)
    assert_same_rows(database.read(ACCOUNTS), accounts_df)


def test_upsert_changes_only_updatable_columns_of_existing_rows(spark, database):
    database.upsert(
        UNITS, units(spark, row(UNITS, "u1", bauart__c="brick"), row(UNITS, "u2"))
    )
    database.create_table(UNITS)
    for _ in range(2):
        database.upsert(
            UNITS,
            units(
                spark,
                row(UNITS, "u1", name="renamed", bauart__c="wood"),
                row(UNITS, "u3"),
            ),
        )
        assert_same_rows(
            database.read(UNITS).select("id", "name", "bauart__c"),
            [
                ("u1", "renamed", "brick"),
                ("u2", "stored u2", None),
                ("u3", "stored u3", None),
            ],
        )


def test_upsert_deduplicates_rows_staged_by_retried_task(spark, database):
    database.upsert(UNITS, units(spark, row(UNITS, "u1"), row(UNITS, "u1")))
    assert database.read(UNITS).count() == 1


def test_load_rolls_back_when_last_statement_fails(spark, database, monkeypatch):
    database.upsert(UNITS, units(spark, row(UNITS, "u1")))
    original_merge_statements = Database.merge_statements
    monkeypatch.setattr(
        Database,
        "merge_statements",
        lambda *args: [*original_merge_statements(*args), 'DROP TABLE "absent"'],
    )
    with pytest.raises(Py4JJavaError):
        database.upsert(
            UNITS, units(spark, row(UNITS, "u1", name="renamed"), row(UNITS, "u2"))
        )
    assert_same_rows(database.read(UNITS).select("id", "name"), [("u1", "stored u1")])


def test_reset_propagates_to_database_and_foreign_keys_stay_enforced(
    spark, database, tables, tmp_path
):
    records = (
        record(ACCOUNTS, "a1"),
        record(OBJEKTS, "b1"),
        record(UNITS, "u1", objekt__c="b1"),
    )
    record_by_spec = dict(zip(SYNCED_TABLES, records))
    data_dir = tables(
        accounts=[row(ACCOUNTS, "a1", parent_id="gone"), row(ACCOUNTS, "gone")],
        objekts=[row(OBJEKTS, "b0", eigentumer__c="gone")],
        units=[row(UNITS, "u1", objekt__c="b0")],
        sync_runs=[run(1)],
        api_pages=[
            page(page_id, spec, [record_by_spec[spec]])
            for page_id, spec in enumerate(record_by_spec)
        ],
    )
    deliver(
        Dataset(spark, data_dir).working_copy(tmp_path, SYNCED_TABLES),
        database,
        constraints=True,
    )
    reset_and_reload(spark, data_dir, output_dir=tmp_path)
    replica = Dataset(spark, data_dir).working_copy(tmp_path, SYNCED_TABLES)
    deliver(replica, database, constraints=True)
    for spec in SYNCED_TABLES:
        assert_same_rows(database.read(spec), replica.read(spec.name))

    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.upsert(UNITS, units(spark, row(UNITS, "u2", objekt__c="b0")))
    database.load({}, emptying=[OBJEKTS])
    assert [database.count(spec) for spec in SYNCED_TABLES] == [1, 0, 0]


def test_postgresql_column_comments_apply_in_syntax_compatible_duckdb(spark):
    statements = Database(
        spark, "jdbc:postgresql://db.invalid/crm"
    ).constraint_statements(OBJEKTS, [], [])
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE TABLE objekts ({' TEXT, '.join(OBJEKTS.names)} TEXT); {'; '.join(statements)}"
        )
        comments = conn.sql(
            "SELECT column_name, comment FROM duckdb_columns WHERE table_name = 'objekts'"
        ).fetchall()
    assert_same_rows(
        comments, [(column.name, column.comment) for column in OBJEKTS.columns]
    )


def test_postgresql_upsert_runs_in_syntax_compatible_duckdb(spark):
    spec = UNITS.narrowed_to(["name", "bauart__c"])
    with duckdb.connect() as conn:
        conn.sql("CREATE TABLE units (id TEXT PRIMARY KEY, name TEXT, bauart__c TEXT)")
        conn.sql("INSERT INTO units VALUES ('u1', 'old', 'brick')")
        conn.sql(
            "CREATE TABLE staged AS SELECT unnest(['u1', 'u2', 'u2']) AS id, 'new' AS name, 'wood' AS bauart__c"
        )
        for statement in Database(
            spark, "jdbc:postgresql://db.invalid/crm"
        ).merge_statements(spec, "staged"):
            conn.sql(statement)
        assert_same_rows(
            conn.sql("FROM units").fetchall(),
            [("u1", "new", "brick"), ("u2", "new", "wood")],
        )


def test_database_is_configured_from_settings_and_repr_hides_password(
    spark, settings, monkeypatch
):
    assert Database.configured(spark) is None
    # The URL and password are dummy values.
    settings({URL_CONF_KEY: "jdbc:postgresql://db.invalid/crm"})
    monkeypatch.setenv("ESTATEMIRROR_DB_PASSWORD", "made-up")
    configured_db = Database.configured(spark)
    assert (configured_db.url, configured_db.properties) == (
        "jdbc:postgresql://db.invalid/crm",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(configured_db)
