"""Integrity checks for primary keys, foreign keys, ownership links and contracts. Ids are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions.columns import is_true
from estatemirror.functions.periods import CONTRACT_PERIOD, LINK_PERIOD
from estatemirror.model.entities import (
    ACCOUNTS,
    LINKS,
    MANAGEMENT,
    OBJEKTS,
    SINGLE_UNIT,
    UNITS,
)
from estatemirror.operators.conform import typed_column_exprs, get_valid_records
from estatemirror.operators.constraints import find_dangling_keys, find_duplicate_keys
from estatemirror.operators.frames import union_all
from estatemirror.operators.intervals import aggregate_by_start_day
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.scratch import materialize


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in each stored table, including exact duplicate rows. A null id fails the job."""
    data = Dataset(spark, data_dir)
    return find_duplicate_keys(
        data.tables() | {"customer_contracts": data["customer_contracts"]}
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored units and ownership links whose foreign keys reference a missing row."""
    tables = Dataset(spark, data_dir).tables()
    dangling_keys = union_all(
        find_dangling_keys(tables[spec.name], spec, tables) for spec in (UNITS, LINKS)
    )
    return dangling_keys.selectExpr(
        "table_name", "id", "column_name", "parent_key AS missing_key", "parent_table"
    )


def check_role_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings whose owner or service provider matches no account. One join checks all twelve roles."""
    tables = Dataset(spark, data_dir).tables([ACCOUNTS, OBJEKTS])
    dangling_keys = find_dangling_keys(tables["objekts"], OBJEKTS, tables)
    return dangling_keys.selectExpr("id", "column_name", "parent_key AS missing_key")


def check_parent_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new accounts that would fail their batch because their parent is missing or arrives after them.

    Each run is validated independently against the stored accounts. Only the first valid record for
    a new id is checked, since updates never change the parent.
    """
    data = Dataset(spark, data_dir)
    accounts = data["accounts"]
    records = get_valid_records(data["api_pages"], [ACCOUNTS]).selectExpr(
        "run_id",
        "struct(page_id, position) AS arrival",
        *typed_column_exprs(ACCOUNTS, ["id", "parent_id"]),
    )
    first_records = records.groupBy("run_id", "id").agg(
        F.expr("min(struct(arrival, parent_id)) AS first")
    )
    inserts = materialize(
        join_parent(first_records, "id", accounts, "anti").select(
            "run_id", "id", "first.*"
        )
    )
    unmatched_inserts = join_parent(
        inserts.where("parent_id != id"), "parent_id", accounts, "anti"
    )
    parents = inserts.selectExpr(
        "run_id", "id AS parent_id", "arrival AS parent_arrival"
    )
    return (
        skew_safe_join(unmatched_inserts, parents, ["run_id", "parent_id"])
        .where("parent_arrival IS NULL OR parent_arrival > arrival")
        .selectExpr(
            "run_id",
            "id",
            "parent_id",
            "nvl2(parent_arrival, 'parent_later', 'parent_missing') AS problem",
        )
    )


def check_ownership_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that end before they start, reference a different building than their unit, or overlap.

    Only links with the same owner and unit can conflict, so the overlap check skips owner-unit pairs
    with a single link. A link overlaps if another starts on the same day, an earlier one covers its
    start date, or the next one starts within its period. This avoids a pairwise self-join.
    """
    data = Dataset(spark, data_dir)
    links = data["owner_relationships"]
    links_with_unit = join_parent(
        links, "unit__c", data["units"], "inner", unit_building="objekt__c"
    )

    ownership_keys = ["unit__c", "owner__c"]
    valid_links = links.where("unit__c IS NOT NULL AND owner__c IS NOT NULL").where(
        LINK_PERIOD.has_days()
    )
    valid_links = valid_links.select(
        "id", *ownership_keys, LINK_PERIOD.start, LINK_PERIOD.end
    )
    duplicate_keys = valid_links.groupBy(*ownership_keys).count().where("count > 1")
    candidate_links = (
        skew_safe_join(valid_links, duplicate_keys, ownership_keys, "semi")
        .distinct()
        .withColumn("first_day", LINK_PERIOD.first_day)
    )
    start_day_stats = aggregate_by_start_day(
        candidate_links, ownership_keys, LINK_PERIOD
    )
    overlaps = start_day_stats.where(
        "periods > 1 OR covered_to >= first_day OR next_start <= last_day"
    )

    problems = {
        "end_before_start": links.where("end_date__c < start_date__c"),
        "building_mismatch": links_with_unit.where("parent_objekt__c != unit_building"),
        "same_owner_overlap": skew_safe_join(
            candidate_links, overlaps, [*ownership_keys, "first_day"], "semi"
        ),
    }
    return union_all(
        df.selectExpr("id", f"'{name}' AS problem") for name, df in problems.items()
    ).distinct()


def check_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts that the rollups would drop or misattribute, with one row per problem."""
    data = Dataset(spark, data_dir)
    contracts = join_parent(
        data["customer_contracts"].distinct(),
        "objekt__c",
        data["objekts"],
        has_building="true",
    )
    contracts = join_parent(
        contracts, "unit__c", data["units"], unit_building="objekt__c"
    )
    contract_kind = F.col("contract_kind")
    unit_id = F.col("unit__c")
    problems = {
        "unknown_building": F.col("has_building").isNull(),
        "unknown_unit": unit_id.isNotNull() & F.col("unit_building").isNull(),
        "building_mismatch": F.col("unit_building") != F.col("objekt__c"),
        "unknown_kind": ~is_true(contract_kind.isin(MANAGEMENT, SINGLE_UNIT)),
        "unit_missing": (contract_kind == SINGLE_UNIT) & unit_id.isNull(),
        "covers_no_day": ~is_true(CONTRACT_PERIOD.has_days()),
    }
    problem_labels = F.array(
        *[F.when(condition, name) for name, condition in problems.items()]
    )
    return contracts.select("id", F.explode(problem_labels).alias("problem")).where(
        "problem IS NOT NULL"
    )
