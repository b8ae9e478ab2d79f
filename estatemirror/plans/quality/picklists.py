"""Checks and transforms for picklist columns, which the sync stores as unvalidated free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions.columns import normalize_text
from estatemirror.operators.frames import union_all
from estatemirror.operators.joins import skew_safe_join
from estatemirror.sources.dataset import Dataset

PICKLISTS = {
    "accounts": ("salutation", "account_source", "industry"),
    "objekts": (
        "address_city",
        "verwaltungsstatus__c",
        "type_weg_mv__c",
        "priority__c",
    ),
    "units": ("type_of_unit__c", "bauart__c"),
}
MULTI_SELECT_COLUMNS = ("account_type__c", "contacttype__pc")
MULTI_SELECT_SEPARATOR = ";"


def picklist_misspellings(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Mapping[str, Sequence[str]] = PICKLISTS,
) -> DataFrame:
    """Return values that differ from the most frequent spelling only in case or surrounding spaces.

    Each row includes that spelling as ``usual_spelling``. Rollups and filters use exact matching, so
    they silently skip these variants.
    """
    data = Dataset(spark, data_dir)
    picklist_values = union_all(
        data[table].unpivot(
            F.lit(table).alias("table_name"),
            list(column_names),
            "column_name",
            "spelling",
        )
        for table, column_names in columns.items()
    )
    group_keys = ["table_name", "column_name", "tidied"]
    spelling_counts = (
        picklist_values.groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("tidied", normalize_text("spelling"))
    )
    canonical_spellings = spelling_counts.groupBy(*group_keys).agg(
        F.expr("min_by(spelling, struct(-row_count, spelling)) AS usual_spelling")
    )
    return (
        skew_safe_join(spelling_counts, canonical_spellings, group_keys, "inner")
        .where("spelling != usual_spelling")
        .drop("tidied")
    )


def account_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the multi-select columns into one row per account, column and choice, for filters and joins."""
    multi_select_values = Dataset(spark, data_dir)["accounts"].unpivot(
        "id", list(MULTI_SELECT_COLUMNS), "column_name", "choices"
    )
    choices = F.array_distinct(
        F.transform(
            F.split("choices", MULTI_SELECT_SEPARATOR), lambda choice: F.trim(choice)
        )
    )
    return multi_select_values.select(
        "id", "column_name", F.explode(choices).alias("choice")
    ).where("choice != ''")
