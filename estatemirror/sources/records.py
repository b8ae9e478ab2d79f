"""Explode API pages into one row per record.

A *landed record* is an element of the ``records`` array of a valid page, duplicates included.
Arrival order is defined by ``page_id`` and then ``position``. A record is *deleted* if its
``IsDeleted`` is JSON true, and *live* otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.functions import conversion, json_values
from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.spec import TableSpec
from estatemirror.sources.pages import (
    prune_record_fields,
    open_pages,
    open_pages_verbatim,
    filter_pages_by_table,
)

METADATA_PREFIX = "attributes"

# Data types of source fields that are not loaded into any table. ``json`` marks object-valued fields.
UNLOADED_FIELD_TYPES = {
    "IsDeleted": "boolean",
    "IsPersonAccount": "boolean",
    "SystemModstamp": "timestamp_ntz",
    "LastActivityDate": "date",
    "LastViewedDate": "timestamp_ntz",
    "BillingAddress": "json",
    "ShippingAddress": "json",
    "PersonMailingAddress": "json",
    "Address__c": "json",
}


def explode_records(
    pages: DataFrame,
    specs: Sequence[TableSpec] = ALL_TABLES,
    *,
    fields: Iterable[str] | None = None,
    keep_empty_pages: bool = False,
) -> DataFrame:
    """Return one row per landed record of the given tables. Supports streaming DataFrames.

    Each row has its page's columns plus ``table_name``, ``position``, ``fields`` (a map of raw
    values), ``source_id`` (``Id`` as a string), ``deleted`` and ``modified_at``
    (``LastModifiedDate`` in UTC, or null if it cannot be parsed).

    Pass ``fields``, which may be empty, to list the additional fields needed and skip parsing the rest.

    With ``keep_empty_pages``, an invalid or empty page produces one row with a null
    ``position``, so that page-level counts can be computed in the same pass.
    """
    filtered_df = filter_pages_by_table(pages, specs)
    if fields is not None:
        filtered_df = prune_record_fields(
            filtered_df,
            *dict.fromkeys(["Id", "IsDeleted", "LastModifiedDate", *fields]),
        )
    parsed_df = open_pages(filtered_df)
    page_columns = [name for name in pages.columns if name != "body"] + [
        "table_name",
        "good",
    ]
    explode = F.posexplode_outer if keep_empty_pages else F.posexplode
    return parsed_df.select(
        *page_columns, explode("records").alias("position", "fields")
    ).selectExpr(
        "*",
        f"{json_values.as_display_text(raw_field_sql('Id'))} AS source_id",
        f"{raw_field_sql('IsDeleted')} <=> {json_values.TRUE} AS deleted",
        f"{conversion.parse_utc_timestamp(raw_field_sql('LastModifiedDate'))} AS modified_at",
    )


def explode_record_json(pages: DataFrame) -> DataFrame:
    """Return one row per landed record, with its ``position`` and its JSON text in ``record``."""
    page_columns = [name for name in pages.columns if name != "body"]
    return (
        open_pages_verbatim(pages)
        .select(*page_columns, F.posexplode("records").alias("position", "raw"))
        .withColumn("record", F.expr(f"coalesce({json_values.as_json('raw')}, 'null')"))
    )


def raw_field_sql(name: str, fields: str = "fields") -> str:
    """Build SQL for the raw value of a source field. It evaluates to null if the field is null or missing."""
    if not name.isidentifier():
        raise ValueError(f"Not a field name: {name!r}")
    return f"try_element_at({fields}, '{name}')"


def is_data_key(key: Column) -> Column:
    """Return whether a record key is a data field rather than API metadata."""
    return ~key.startswith(METADATA_PREFIX)


def modified_after(cutoff: Column) -> Column:
    """Return whether a record falls within the lookback window.

    Records without a parseable timestamp are kept, so that validation reports them instead of the
    filter silently dropping them. If the cutoff is null, all records are kept.
    """
    return F.coalesce(F.col("modified_at") > cutoff, F.lit(True))


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Convert a naive UTC datetime to a literal that is unaffected by the session time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def build_source_field_exprs(
    names: Iterable[str], types: Mapping[str, str] | None = None
) -> list[str]:
    """Build one select expression per distinct source field, aliased to the field name.

    Each field uses its type from ``types``, falling back to its known type and then to string.
    Length limits are not enforced, and values that fail conversion become null.
    """
    field_types = {
        column.source: column.data_type for spec in ALL_TABLES for column in spec.loaded
    }
    field_types |= UNLOADED_FIELD_TYPES | dict(types or {})
    select_exprs = []
    for name in dict.fromkeys(names):
        raw_sql = raw_field_sql(name)
        data_type = field_types.get(name, "string")
        value_sql = (
            json_values.as_json(raw_sql)
            if data_type == "json"
            else conversion.convert(raw_sql, data_type)
        )
        select_exprs.append(f"{value_sql} AS {name}")
    return select_exprs
