"""Building reports: provider workload, portfolio by city, and expiring management contracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemirror.functions.columns import normalize_text
from estatemirror.functions.periods import CONTRACT_PERIOD, DEFAULT_AS_OF
from estatemirror.model.entities import MANAGEMENT, ROLE_COLUMNS
from estatemirror.operators.frames import union_all
from estatemirror.operators.intervals import merge_intervals
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.operators.rollups import count_children
from estatemirror.sources.dataset import Dataset


def provider_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accounts in each of the twelve building roles by the number of buildings they serve.

    Ranks are computed from a histogram of building counts. With n buildings there are fewer than
    sqrt(2n) distinct counts, so no single task has to sort all the accounts of a role.
    """
    dataset = Dataset(spark, data_dir)
    workloads = (
        dataset["objekts"]
        .join(count_children(dataset["units"], "objekt__c", "units"), "id", "left")
        .unpivot("units", list(ROLE_COLUMNS), "role_name", "account_id")
        .where("account_id IS NOT NULL")
        .groupBy("role_name", "account_id")
        .agg(
            F.count("*").alias("building_count"),
            F.expr("coalesce(sum(units), 0) AS unit_count"),
        )
    )
    rank_window = Window.partitionBy("role_name").orderBy(F.desc("building_count"))
    ranks = (
        workloads.groupBy("role_name", "building_count")
        .agg(F.count("*").alias("tied"))
        .withColumn("role_rank", F.sum("tied").over(rank_window) - F.col("tied") + 1)
    )
    ranked_workloads = skew_safe_join(
        workloads, ranks, ["role_name", "building_count"], "inner"
    )
    return join_parent(
        ranked_workloads, "account_id", dataset["accounts"], account_name="name"
    ).select(
        "role_name",
        "account_id",
        "account_name",
        "building_count",
        "unit_count",
        "role_rank",
    )


def city_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, buildings and areas by city and unit type, with city subtotals and a grand total.

    Cities and types are trimmed and lowercased first. ``grain`` distinguishes a subtotal from a group
    with a null city or type. Units are pre-aggregated per building before the join, so each building
    is one row in its group and no distinct count is needed.
    """
    dataset = Dataset(spark, data_dir)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("unit_count", "floor_area", "heated_area")
    ]
    units = dataset["units"].select(
        F.col("objekt__c").alias("id"),
        normalize_text("type_of_unit__c").alias("unit_type"),
        F.lit(1).alias("unit_count"),
        F.col("wohnflache__c").cast("decimal(8,2)").alias("floor_area"),
        F.col("heizflache__c").cast("decimal(8,2)").alias("heated_area"),
    )
    building_cities = dataset["objekts"].select(
        "id", normalize_text("address_city").alias("city")
    )
    by_building_and_type = (
        units.groupBy("id", "unit_type").agg(*sum_exprs).join(building_cities, "id")
    )
    by_building = by_building_and_type.groupBy("id", "city").agg(*sum_exprs)

    def aggregate_at_grain(
        grain: str, buildings: DataFrame, *group_cols: str
    ) -> DataFrame:
        return buildings.groupBy(*group_cols).agg(
            F.lit(grain).alias("grain"),
            F.count("*").alias("building_count"),
            *sum_exprs,
        )

    rollups = [
        aggregate_at_grain("city_type", by_building_and_type, "city", "unit_type"),
        aggregate_at_grain("city", by_building, "city"),
        aggregate_at_grain("all", by_building),
    ]
    return union_all(rollups).selectExpr(
        "grain",
        "city",
        "unit_type",
        "coalesce(unit_count, 0) AS unit_count",
        "building_count",
        "CAST(floor_area AS decimal(20,2))",
        "CAST(heated_area AS decimal(20,2))",
    )


def expiring_management_contracts(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find managed buildings whose contract coverage, including signed renewals, expires by the end of next year.

    Overlapping or adjacent contracts are merged into one coverage period.
    """
    dataset = Dataset(spark, data_dir)
    contracts = dataset["customer_contracts"].where(
        F.col("contract_kind") == MANAGEMENT
    )
    as_of_day, cutoff_day = (
        F.unix_date(F.lit(day)) for day in (as_of, date(as_of.year + 1, 12, 31))
    )
    expiring_coverage = (
        merge_intervals(contracts, ["objekt__c"], CONTRACT_PERIOD)
        .where(
            (F.col("first_day") <= as_of_day)
            & F.col("last_day").between(as_of_day, cutoff_day)
        )
        .select(
            F.col("objekt__c").alias("id"),
            F.date_from_unix_date("last_day").alias("covered_until"),
            (F.col("last_day") - as_of_day).alias("days_left"),
        )
    )
    buildings = dataset["objekts"].select("id", "name").join(expiring_coverage, "id")
    return buildings.join(
        count_children(dataset["units"], "objekt__c", "unit_count"), "id", "left"
    ).fillna(0, "unit_count")
