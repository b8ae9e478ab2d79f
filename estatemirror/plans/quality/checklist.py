"""Post-sync data quality checks: row counts, freshness, relationships and nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.model.entities import SYNCED_TABLES
from estatemirror.operators.frames import union_all
from estatemirror.operators.joins import join_parent
from estatemirror.sources.dataset import Dataset


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of rows in each synced table."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS total")
        for name, df in Dataset(spark, data_dir).tables(SYNCED_TABLES).items()
    )


def latest_accounts(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the most recently modified accounts as a freshness check. Ties are broken by lowest id."""
    return _get_latest_rows(
        Dataset(spark, data_dir)["accounts"], count, "person_email", "account_type__c"
    )


def latest_objekts(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the most recently modified buildings as a freshness check. Ties are broken by lowest id."""
    return _get_latest_rows(
        Dataset(spark, data_dir)["objekts"],
        count,
        "address_city",
        "property_manager__c",
    )


def preview_rows(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the rows with the lowest ids in each synced table as a deterministic preview."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "id", "name", "last_modified_date")
        .orderBy("id")
        .limit(count)
        for name, df in Dataset(spark, data_dir).tables(SYNCED_TABLES).items()
    )


def units_with_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units that have a matching building, with the building's name and city."""
    data = Dataset(spark, data_dir)
    units = data["units"].selectExpr(
        "id AS unit_id", "name AS unit_name", "type_of_unit__c", "objekt__c"
    )
    matched_units = join_parent(
        units,
        "objekt__c",
        data["objekts"],
        "inner",
        building_name="name",
        address_city="address_city",
    )
    return matched_units.drop("objekt__c")


def building_record_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings whose ``owner_id`` matches an account. Few do, as it usually references a user or group."""
    return _join_buildings_to_accounts(Dataset(spark, data_dir), "owner_id")


def building_legal_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings whose legal owner matches an account, with the owner's name and email."""
    return _join_buildings_to_accounts(Dataset(spark, data_dir), "eigentumer__c")


def objekts_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings with a null city, which can indicate misaligned address fields."""
    buildings = Dataset(spark, data_dir)["objekts"]
    return buildings.where("address_city IS NULL").select(
        "id", "name", "address_street", "address_city"
    )


def accounts_with_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a non-null personal email address. The format is not validated."""
    accounts = Dataset(spark, data_dir)["accounts"]
    return accounts.where("person_email IS NOT NULL").select(
        "id", "name", "person_email", "phone"
    )


def post_sync_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per check with its matching row count, total row count and latest modification time.

    All checks on a table are computed in a single pass.
    """
    data = Dataset(spark, data_dir)
    accounts = data["accounts"]
    buildings = data["objekts"]
    flagged_buildings = join_parent(
        buildings, "owner_id", accounts, has_record_owner="true"
    )
    flagged_buildings = join_parent(
        flagged_buildings, "eigentumer__c", accounts, has_legal_owner="true"
    )
    flagged_units = join_parent(
        data["units"], "objekt__c", buildings, has_building="true"
    )
    return union_all(
        [
            _aggregate_checks(
                accounts,
                total_accounts="true",
                accounts_with_email="person_email IS NOT NULL",
            ),
            _aggregate_checks(
                flagged_buildings,
                total_objekts="true",
                objekts_with_record_owner="has_record_owner",
                objekts_with_legal_owner="has_legal_owner",
                objekts_missing_city="address_city IS NULL",
            ),
            _aggregate_checks(
                flagged_units, total_units="true", units_with_building="has_building"
            ),
        ]
    )


def _get_latest_rows(df: DataFrame, count: int, *extra_columns: str) -> DataFrame:
    projected_df = df.select("id", "name", *extra_columns, "last_modified_date")
    return projected_df.orderBy(F.desc_nulls_first("last_modified_date"), "id").limit(
        count
    )


def _join_buildings_to_accounts(data: Dataset, join_key: str) -> DataFrame:
    buildings = data["objekts"].selectExpr(
        "id AS building_id", "name AS building_name", f"{join_key} AS account_id"
    )
    accounts = data["accounts"]
    return join_parent(
        buildings,
        "account_id",
        accounts,
        "inner",
        owner_name="name",
        owner_email="person_email",
    )


def _aggregate_checks(df: DataFrame, **conditions: str) -> DataFrame:
    check_structs_sql = ", ".join(
        f"""struct('{name}' AS check_name, count_if({condition}) AS row_count, count(*) AS table_rows,
            max(IF({condition}, last_modified_date, NULL)) AS latest_modified)"""
        for name, condition in conditions.items()
    )
    return df.selectExpr(f"array({check_structs_sql}) AS lines").selectExpr(
        "inline(lines)"
    )
