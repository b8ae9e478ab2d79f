"""Reports on current and historical unit ownership.

An ownership link is *current* if its period covers the as-of date. Duplicate links do not affect results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemirror.functions.columns import normalize_text
from estatemirror.functions.periods import CONTRACT_PERIOD, DEFAULT_AS_OF, LINK_PERIOD
from estatemirror.model.entities import SINGLE_UNIT
from estatemirror.operators.intervals import (
    aggregate_by_start_day,
    range_join,
    find_gaps,
)
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.operators.rollups import count_children
from estatemirror.sources.dataset import Dataset

OWNERSHIP_KEY_COLUMNS = ["unit__c", "owner__c"]


def ownership_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ownership link with its owner, unit and building names. Unmatched keys yield nulls."""
    dataset = Dataset(spark, data_dir)
    links = dataset["owner_relationships"].select(
        "id", "owner__c", "unit__c", "parent_objekt__c", "start_date__c", "end_date__c"
    )
    links = join_parent(
        links.distinct(), "owner__c", dataset["accounts"], owner_name="name"
    )
    links = join_parent(
        links,
        "unit__c",
        dataset["units"],
        unit_name="name",
        type_of_unit__c="type_of_unit__c",
    )
    return join_parent(
        links,
        "parent_objekt__c",
        dataset["objekts"],
        building_name="name",
        address_city="address_city",
    )


def owner_portfolio(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate each known owner's current units, solely owned units, buildings and floor area.

    A co-owned unit counts in full for each of its owners.
    """
    dataset = Dataset(spark, data_dir)
    accounts = dataset["accounts"]
    ownerships = join_parent(
        _get_current_ownerships(dataset, as_of), "owner__c", accounts, "semi"
    )
    units = dataset["units"].join(count_children(ownerships, "unit__c", "owners"), "id")
    owned_units = join_parent(
        ownerships,
        "unit__c",
        units,
        "inner",
        building="objekt__c",
        area="wohnflache__c",
        owners="owners",
    )
    totals = owned_units.groupBy(F.col("owner__c").alias("account_id")).agg(
        F.count("*").alias("unit_count"),
        F.count_if(F.col("owners") == 1).alias("sole_units"),
        F.count_distinct("building").alias("building_count"),
        F.sum(F.col("area").cast("decimal(10,2)")).alias("floor_area"),
    )
    return accounts.selectExpr("id AS account_id", "name AS owner_name").join(
        totals, "account_id"
    )


def building_owner_concentration(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top owner by unit count, and that owner's share, for each building that has units.

    Ties go to the lowest id. The building is taken from the unit, not from the ownership link.
    """
    dataset = Dataset(spark, data_dir)
    units = dataset["units"]
    owner_stats = (
        join_parent(
            _get_current_ownerships(dataset, as_of),
            "unit__c",
            units,
            "inner",
            id="objekt__c",
        )
        .groupBy("id", "owner__c")
        .agg(F.count("*").alias("held"))
        .groupBy("id")
        .agg(
            F.count("*").alias("owner_count"),
            F.expr("min_by(owner__c, struct(-held, owner__c)) AS top_owner"),
            F.max("held").alias("top_owner_units"),
        )
    )
    return (
        count_children(units, "objekt__c", "unit_count")
        .join(dataset["objekts"], "id", "semi")
        .join(owner_stats, "id", "left")
        .fillna(0, ["owner_count", "top_owner_units"])
        .withColumn("top_share", F.col("top_owner_units") / F.col("unit_count"))
    )


def building_owner_emails(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build each building's mailing list: one row per email address, with current owner and unit counts.

    The personal address takes precedence over the general one. Opt-out flags are never fetched, so
    consent must be checked elsewhere.
    """
    dataset = Dataset(spark, data_dir)
    email = F.coalesce(normalize_text("person_email"), normalize_text("email__c"))
    account_emails = dataset["accounts"].select("id", email.alias("email")).dropna()
    ownerships = join_parent(
        _get_current_ownerships(dataset, as_of),
        "owner__c",
        account_emails,
        "inner",
        email="email",
    )
    return (
        join_parent(
            ownerships, "unit__c", dataset["units"], "inner", building_id="objekt__c"
        )
        .groupBy("building_id", "email")
        .agg(
            F.count_distinct("owner__c").alias("owner_count"),
            F.count_distinct("unit__c").alias("unit_count"),
        )
    )


def ownership_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between a unit's ownership periods, when it has no owner on record."""
    return find_gaps(
        _get_non_null_links(Dataset(spark, data_dir)), ["unit__c"], LINK_PERIOD
    )


def units_without_owner(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find units with no current owner to bill or invite, with their last and next ownership dates.

    Unlike ``ownership_gaps``, this also finds units whose last link has expired or that never had one.
    """
    dataset = Dataset(spark, data_dir)
    ownership_status = (
        _get_non_null_links(dataset)
        .where(LINK_PERIOD.has_days())
        .groupBy(F.col("unit__c").alias("id"))
        .agg(
            F.bool_or(LINK_PERIOD.covers(as_of)).alias("is_owned"),
            F.max(F.when(F.col(LINK_PERIOD.end) < as_of, F.col(LINK_PERIOD.end))).alias(
                "last_owned"
            ),
            F.min(
                F.when(F.col(LINK_PERIOD.start) > as_of, F.col(LINK_PERIOD.start))
            ).alias("next_owned"),
        )
    )
    units = dataset["units"].select("id", "name", "objekt__c")
    return (
        units.join(ownership_status, "id", "left")
        .where("is_owned IS NOT TRUE")
        .drop("is_owned")
    )


def ownership_transfers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units transferred to a new owner each month, with a running total of acquisitions.

    Excludes a unit's initial owners and any owner who already owned it on the previous day.
    """
    links = _get_non_null_links(Dataset(spark, data_dir)).where(LINK_PERIOD.has_days())
    acquisitions = aggregate_by_start_day(
        links, OWNERSHIP_KEY_COLUMNS, LINK_PERIOD
    ).where("covered_to IS NULL OR covered_to < first_day - 1")
    first_owned_days = links.groupBy("unit__c").agg(
        F.min(LINK_PERIOD.first_day).alias("first_owned")
    )
    monthly_transfers = (
        skew_safe_join(acquisitions, first_owned_days, "unit__c", "inner")
        .where("first_day > first_owned")
        .groupBy(
            F.trunc(F.date_from_unix_date("first_day"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("acquisitions"),
            F.count_distinct("unit__c").alias("unit_count"),
            F.count_distinct("owner__c").alias("buyer_count"),
        )
    )
    # The unpartitioned window is safe: it has one row per month, regardless of the number of links.
    return monthly_transfers.withColumn(
        "running_total", F.sum("acquisitions").over(Window.orderBy("month_start"))
    )


def contract_owner_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the unit's owners, and their ownership start dates, as of each single-unit contract's start date.

    Returns one row per co-owner, or one row with null owner columns if there is no owner. Each period
    is trimmed to the days not covered by an earlier period of the same owner. A day therefore matches
    at most one interval per owner, taken from the earliest period that covers it.
    """
    dataset = Dataset(spark, data_dir)
    contracts = (
        dataset["customer_contracts"]
        .where(F.col("contract_kind") == SINGLE_UNIT)
        .selectExpr("id AS contract_id", "unit__c", "start_date")
        .distinct()
    )
    disjoint_intervals = (
        aggregate_by_start_day(
            _get_non_null_links(dataset), OWNERSHIP_KEY_COLUMNS, LINK_PERIOD
        )
        .selectExpr(
            *OWNERSHIP_KEY_COLUMNS,
            "date_from_unix_date(first_day) AS owned_since",
            "greatest(first_day, covered_to + 1) AS first_day",
            "last_day",
        )
        .where("first_day <= last_day")
    )
    contract_owners = range_join(
        contracts, CONTRACT_PERIOD.first_day, disjoint_intervals, ["unit__c"]
    )
    contract_owners = contract_owners.select(
        "contract_id", "owner__c", "unit__c", "start_date", "owned_since"
    )
    unmatched_contracts = contracts.join(
        contract_owners.select("contract_id").distinct(), "contract_id", "anti"
    )
    return contract_owners.unionByName(unmatched_contracts, allowMissingColumns=True)


def _get_non_null_links(dataset: Dataset) -> DataFrame:
    return dataset["owner_relationships"].where(
        "unit__c IS NOT NULL AND owner__c IS NOT NULL"
    )


def _get_current_ownerships(dataset: Dataset, as_of: date) -> DataFrame:
    return (
        _get_non_null_links(dataset)
        .where(LINK_PERIOD.covers(as_of))
        .select(*OWNERSHIP_KEY_COLUMNS)
        .distinct()
    )
