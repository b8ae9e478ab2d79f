"""Recompute roll-up and formula columns.

The source system computes these columns and the sync copies them only on insert, so they go stale.
The source publishes their labels but few of their formulas, so each rule here is inferred from its
label. Stored values are ignored, and duplicate contracts or ownership links are counted once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions.columns import is_true, normalize_text
from estatemirror.functions.periods import CONTRACT_PERIOD, DEFAULT_AS_OF, LINK_PERIOD
from estatemirror.model.entities import (
    MANAGEMENT,
    OBJEKTS,
    SINGLE_UNIT,
    UNIT_COUNT_COLUMNS,
)
from estatemirror.operators.frames import create_empty_df, union_all
from estatemirror.operators.intervals import merge_intervals
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.operators.rollups import roll_up
from estatemirror.sources.dataset import SCHEMAS, Dataset

UNIT_FORMULAS = {
    "difference_we__c": "try_subtract(anzahl_we__c, apartment_unit__c)",
    "difference_gew__c": "try_subtract(anzahl_gew__c, gewerbeeinheiten__c)",
    "different_stellplatz__c": "try_subtract(anzahl_stellplaz__c, stellplatze__c)",
    "total_houses_and_offices__c": "apartment_unit__c + gewerbeeinheiten__c",
    "wohn_gewerbeeinheiten__c": "try_add(anzahl_we__c, anzahl_gew__c)",
}
# Per contract kind: the column with the latest end date, and the flag that this date has not passed.
LATEST_END_DATE_COLUMNS = {
    MANAGEMENT: "verwaltervertragsende__c",
    SINGLE_UNIT: "vertragsende_letzter_sev_vertrag__c",
}
ACTIVE_FLAG_COLUMNS = {
    MANAGEMENT: "check_today_with_last_vertrage_date__c",
    SINGLE_UNIT: "check_today_with_last_sev_date__c",
}
BUILDING_LABEL_SQL = "concat_ws(' ', objekt_id__c, name)"

VIEW_LINK_TEMPLATE = '<a href="/%s" target="_blank">Öffnen</a>'


def rollup_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count apartments, commercial units and parking spaces per building. Non-standard types are excluded."""
    dataset = Dataset(spark, data_dir)
    return _with_unit_counts(dataset["objekts"].select("id"), dataset["units"])


def unit_count_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute declared minus recorded units per type, and the totals of apartments and commercial units."""
    dataset = Dataset(spark, data_dir)
    unit_counts = _with_unit_counts(dataset["objekts"], dataset["units"])
    return unit_counts.selectExpr(
        "id", *[f"{formula} AS {name}" for name, formula in UNIT_FORMULAS.items()]
    )


def rollup_contract_counts(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each building's contracts: in total, active this year, and active next year."""
    dataset = Dataset(spark, data_dir)
    contracts = (
        dataset["customer_contracts"]
        .select("id", "objekt__c", "start_date", "end_date")
        .distinct()
    )
    return roll_up(
        dataset["objekts"].select("id"),
        contracts,
        "objekt__c",
        counts=_build_contract_count_conditions(as_of),
    )


def rollup_contract_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's latest management and single-unit contract end dates, ignoring open-ended contracts."""
    dataset = Dataset(spark, data_dir)
    return roll_up(
        dataset["objekts"].select("id"),
        dataset["customer_contracts"],
        "objekt__c",
        maxima=_build_contract_end_columns(),
    )


def contract_date_flags(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag whether the latest end date of each contract kind is on or after ``as_of``. False if there is none."""
    return (
        rollup_contract_end(spark, data_dir)
        .withColumns(_build_active_flags(as_of))
        .drop(*LATEST_END_DATE_COLUMNS.values())
    )


def building_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's display label: its number, if it has one, and its name."""
    return Dataset(spark, data_dir)["objekts"].selectExpr(
        "id", f"{BUILDING_LABEL_SQL} AS id_name__c"
    )


def refresh_building_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a building table with all sixteen derived columns recomputed, and return those columns.

    The new table is written to a replica in ``output_dir``. The synced table is not modified.
    """
    dataset = Dataset(spark, data_dir)
    counts = _build_contract_count_conditions(as_of)
    end_dates = _build_contract_end_columns()
    flags = _build_active_flags(as_of)
    replica = dataset.working_copy(output_dir, [OBJEKTS])
    buildings = _with_unit_counts(
        replica.read("objekts", lineage=True), dataset["units"]
    )
    buildings = roll_up(
        buildings,
        dataset["customer_contracts"].distinct(),
        "objekt__c",
        counts,
        end_dates,
    )
    formulas = {
        name: F.expr(formula)
        for name, formula in (
            UNIT_FORMULAS | {"id_name__c": BUILDING_LABEL_SQL}
        ).items()
    }
    replica.replace({"objekts": buildings.withColumns(formulas | flags)})
    refreshed_columns = [
        *UNIT_COUNT_COLUMNS,
        *UNIT_FORMULAS,
        *counts,
        *end_dates,
        *flags,
        "id_name__c",
    ]
    return replica.read("objekts").select("id", *refreshed_columns)


def refresh_status_formulas(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    notice_days: int = 183,
) -> DataFrame:
    """Recompute each building's five text formulas, listing outdated stored values in ``stale_columns``.

    * ``city_group__c``: the latest ``city_groups`` entry for its city, ignoring case and leading or
      trailing spaces.
    * ``management_level__c``: ``premium`` if both a management and a single-unit contract are active,
      ``standard`` with only the former, ``basic`` with only the latter.
    * ``property_manager__c``: the name in ``users`` for its ``owner_id``.
    * ``verwaltungsstatus__c``: ``active`` under a management contract, or ``notice given`` if coverage,
      including renewals, ends within ``notice_days``; otherwise ``onboarding`` if a contract starts in
      the future, and ``ended`` if all have expired.
    * ``view_link__c``: the link that opens the building.

    If ``city_groups`` or ``users`` is missing or has no match, the stored value is kept and its
    column is listed in ``not_recomputed``.
    """
    dataset = Dataset(spark, data_dir)
    buildings = dataset["objekts"].withColumn("city", normalize_text("address_city"))
    today = F.unix_date(F.lit(as_of))
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    is_management = F.col("contract_kind") == MANAGEMENT
    coverage_exprs = {
        "managed_until": F.when(
            is_management & today.between(first_day, last_day), last_day
        ),
        "latest_start": F.when(is_management, first_day),
        "has_unit_contract": (F.col("contract_kind") == SINGLE_UNIT)
        & today.between(first_day, last_day),
    }
    intervals = merge_intervals(
        dataset["customer_contracts"], ["objekt__c", "contract_kind"], CONTRACT_PERIOD
    )
    enriched = _with_city_group_and_user_name(
        roll_up(buildings, intervals, "objekt__c", maxima=coverage_exprs), dataset
    )

    is_managed = F.col("managed_until").isNotNull()
    has_unit_contract = F.col("has_unit_contract")
    formulas = {
        "city_group__c": F.coalesce("listed_group", "city_group__c"),
        "management_level__c": (
            F.when(is_managed & has_unit_contract, "premium")
            .when(is_managed, "standard")
            .when(has_unit_contract, "basic")
        ),
        "property_manager__c": F.coalesce("user_name", "property_manager__c"),
        "verwaltungsstatus__c": (
            F.when(F.col("managed_until") > today + notice_days, "active")
            .when(is_managed, "notice given")
            .when(F.col("latest_start") > today, "onboarding")
            .when(F.col("latest_start").isNotNull(), "ended")
        ),
        "view_link__c": F.format_string(VIEW_LINK_TEMPLATE, F.url_encode("id")),
    }
    stale_columns = F.concat_ws(
        ",",
        *[
            F.when(~value.eqNullSafe(F.col(name)), name)
            for name, value in formulas.items()
        ],
    )
    lookup_columns = {
        "city_group__c": "listed_group",
        "property_manager__c": "user_name",
    }
    not_recomputed = F.concat_ws(
        ",",
        *[
            F.when(F.isnull(lookup_column), name)
            for name, lookup_column in lookup_columns.items()
        ],
    )
    formula_columns = [value.alias(name) for name, value in formulas.items()]
    return enriched.select(
        "id",
        *formula_columns,
        stale_columns.alias("stale_columns"),
        not_recomputed.alias("not_recomputed"),
    )


def unit_contract_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize contracts per unit: total count, active single-unit count, and latest start and end dates."""
    dataset = Dataset(spark, data_dir)
    contracts = (
        dataset["customer_contracts"]
        .where("unit__c IS NOT NULL")
        .drop("objekt__c")
        .distinct()
    )
    is_active_single_unit = (
        F.col("contract_kind") == SINGLE_UNIT
    ) & CONTRACT_PERIOD.covers(as_of)
    return roll_up(
        dataset["units"].select("id"),
        contracts,
        "unit__c",
        counts={
            "count_vertrage__c": F.lit(True),
            "count_active_sev_contracts__c": is_active_single_unit,
        },
        maxima={
            "last_vertrag_start_date__c": F.col("start_date"),
            "last_vertrage_end_date__c": F.col("end_date"),
        },
    )


def ownership_active(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag active ownership links, both by the source's rule (end date required) and including open-ended links."""
    covers_as_of = is_true(LINK_PERIOD.covers(as_of))
    is_active = covers_as_of & F.col(LINK_PERIOD.end).isNotNull()
    links = Dataset(spark, data_dir)["owner_relationships"]
    return links.select(
        "id", is_active.alias("active__c"), covers_as_of.alias("active_open_ended")
    ).distinct()


def parent_lookup_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of each denormalized parent field on units and links, and whether it changed."""
    dataset = Dataset(spark, data_dir)
    buildings = dataset["objekts"]
    units = dataset["units"]
    links = dataset["owner_relationships"].select(
        "id",
        "unit__c",
        "parent_objekt__c",
        "haus_unit_description__c",
        "objekt_name__c",
    )
    links = join_parent(
        links.distinct(), "unit__c", units, unit_description="description__c"
    )
    links = join_parent(links, "parent_objekt__c", buildings, building_name="name")
    units = join_parent(units, "objekt__c", buildings, building_name="name")
    return union_all(
        [
            _unpivot_lookup_values(units, "units", objekt_text__c="building_name"),
            _unpivot_lookup_values(
                links,
                "owner_relationships",
                haus_unit_description__c="unit_description",
                objekt_name__c="building_name",
            ),
        ]
    )


def _with_city_group_and_user_name(buildings: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the ``listed_group`` and ``user_name`` lookup columns. Blank values are treated as missing."""
    city_groups, users = (
        (
            dataset[name]
            if name in dataset
            else create_empty_df(dataset.spark, SCHEMAS[name])
        )
        for name in ("city_groups", "users")
    )
    by_city = city_groups.where("trim(city_group) != ''").groupBy(
        normalize_text("city").alias("city")
    )
    with_city_group = skew_safe_join(
        buildings,
        by_city.agg(F.trim(F.max_by("city_group", "entry_id")).alias("listed_group")),
        "city",
    )
    return join_parent(
        with_city_group, "owner_id", users, user_name="nullif(trim(name), '')"
    )


def _with_unit_counts(buildings: DataFrame, units: DataFrame) -> DataFrame:
    counts = {
        name: F.col("type_of_unit__c") == unit_type
        for name, unit_type in UNIT_COUNT_COLUMNS.items()
    }
    return roll_up(buildings, units, "objekt__c", counts)


def _build_contract_count_conditions(as_of: date) -> dict[str, Column]:
    return {
        "total_vertrage__c": F.lit(True),
        "in_management_this_year__c": CONTRACT_PERIOD.touches_year(as_of.year),
        "in_management_next_year__c": CONTRACT_PERIOD.touches_year(as_of.year + 1),
    }


def _build_contract_end_columns() -> dict[str, Column]:
    return {
        name: F.when(F.col("contract_kind") == kind, F.col("end_date"))
        for kind, name in LATEST_END_DATE_COLUMNS.items()
    }


def _build_active_flags(as_of: date) -> dict[str, Column]:
    return {
        name: is_true(F.col(LATEST_END_DATE_COLUMNS[kind]) >= as_of)
        for kind, name in ACTIVE_FLAG_COLUMNS.items()
    }


def _unpivot_lookup_values(
    df: DataFrame, table_name: str, **source_columns: str
) -> DataFrame:
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {source} AS new_value, NOT {source} <=> {name} AS changed)"
        for name, source in source_columns.items()
    )
    return df.selectExpr(
        f"'{table_name}' AS table_name", "id", f"inline(array({structs_sql}))"
    )
