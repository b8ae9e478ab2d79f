"""Parse landed API responses and their pagination envelope.

A page is valid (``good``) if its HTTP status is 200 and its body is a single complete JSON object.
Any other page is invalid and yields no records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.functions import conversion, json_values
from estatemirror.functions.columns import prevent_inlining, let, map_lookup
from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.spec import TableSpec

PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, object_name string, cursor_id bigint, page_no int, "
    "fetched_at timestamp_ntz, http_status int, body string, query string"
)
ENVELOPE_SCHEMA = (
    "done: string, nextRecordsUrl: string, totalSize: string, records: {records}"
)
FIELD_MAP_TYPE = "map<string, string>"

PAGES_PER_RUN = 2**30
RUN_ID_RULE = "A run id is a number below 2^32, such as 7 or 20250301, or a time such as 20250301020000."

_FALLBACK_RECORDS_SQL = (
    f"from_json(odd.pages[1].records, 'array<string>', {json_values.STRICT_OPTIONS})"
)


def filter_pages_by_table(
    pages: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Filter pages to the source objects of the given tables and add a ``table_name`` column."""
    table_by_object = {spec.source_object: spec.name for spec in specs}
    object_col = F.col("object_name")
    return pages.where(object_col.isin(*table_by_object)).withColumn(
        "table_name", map_lookup(object_col, table_by_object)
    )


def prune_record_fields(pages: DataFrame, *fields: str) -> DataFrame:
    """Prune the records in each ``body`` to the given fields, making later parsing several times cheaper.

    A page is left unchanged if it does not match the expected schema, or if a selected field holds
    a value other than a string or boolean, since re-serializing could change its representation.
    """
    record_type = f"struct<{', '.join(f'`{name}`: variant' for name in fields)}>"
    envelope_schema = f"done: variant, nextRecordsUrl: variant, totalSize: variant, records: array<{record_type}>"
    pruned_sql = let(
        "parsed",
        _build_from_json_sql(_wrap_with_sentinels("body"), envelope_schema),
        f"IF({_is_fully_parsed('parsed')}, to_json(parsed.pages[1]), NULL)",
    )
    may_be_reformatted = (
        rf"""cut RLIKE r'"(?:{"|".join(fields)})":(?:[-\d\[{{]|"-?Infinity")'"""
    )
    return pages.withColumn(
        "body",
        F.expr(
            let(
                "cut", pruned_sql, f"IF(cut IS NULL OR {may_be_reformatted}, body, cut)"
            )
        ),
    )


def open_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once, replacing ``body`` with its envelope fields and records.

    Adds ``good``; ``has_more``, true only if ``done`` is false; ``has_link``, true if there is a
    next-page URL; ``total_size``; and ``records``, each a map from field name to raw value. If a
    record has duplicate keys, the last value is kept.
    """
    record_map_sql = (
        f"from_json(element, '{FIELD_MAP_TYPE}', {json_values.STRICT_OPTIONS})"
    )
    fallback_records_sql = (
        f"transform({_FALLBACK_RECORDS_SQL}, element -> {record_map_sql})"
    )
    return _parse_pages(pages, FIELD_MAP_TYPE, fallback_records_sql).withColumn(
        "records", F.expr(_deduplicate_map_keys("records"))
    )


def open_pages_verbatim(pages: DataFrame) -> DataFrame:
    """Parse pages like ``open_pages``, but keep each record as a single raw value."""
    return _parse_pages(pages, "string", _FALLBACK_RECORDS_SQL)


def page_summaries(pages: DataFrame) -> DataFrame:
    """Parse pages like ``open_pages``, but return ``record_count`` instead of the records."""
    return (
        open_pages(prune_record_fields(pages))
        .withColumn("record_count", F.size("records"))
        .drop("records")
    )


def bad_pages(pages: DataFrame) -> DataFrame:
    """Return the invalid pages with their original columns and body."""
    invalid_df = page_summaries(pages.withColumn("answer", F.col("body"))).where(
        "NOT good"
    )
    return invalid_df.withColumnRenamed("answer", "body").select(*pages.columns)


def first_page_id(run_id: str) -> Column:
    """Return the start of the page ID range this library assigns to a run. It increases with the run ID.

    The result is null for a run ID that violates ``RUN_ID_RULE``.
    """
    digits_sql = f"CAST({run_id} AS string)"
    timestamp_sql = f"regexp_replace(rpad({digits_sql}, 14, '0'), '(....)(..)(..)(..)(..)(..)', '$1-$2-$3 $4:$5:$6')"
    seconds_sql = f"(try_cast({timestamp_sql} AS timestamp_ntz) - TIMESTAMP_NTZ '2000-01-01') div INTERVAL 1 SECOND"
    run_ordinal_sql = rf"""CASE
        WHEN {run_id} BETWEEN 0 AND {2**32 - 1} THEN {run_id}
        WHEN {digits_sql} RLIKE r'^20(\d\d){{5,6}}$' THEN {2**32} + {seconds_sql}
    END"""
    return F.expr(run_ordinal_sql) * PAGES_PER_RUN


def _parse_pages(
    pages: DataFrame, record_type: str, fallback_records_sql: str
) -> DataFrame:
    passthrough_columns = [name for name in pages.columns if name != "body"]
    wrapped_body_sql = f"IF(http_status = 200, {_wrap_with_sentinels(json_values.tag_values('body'))}, NULL)"
    primary_parse_sql = _build_from_json_sql(
        wrapped_body_sql, ENVELOPE_SCHEMA.format(records=f"array<{record_type}>")
    )
    # The primary parse also fails on well-formed pages whose records are not an array of objects.
    fallback_parse_sql = _build_from_json_sql(
        "usual.unreadable", ENVELOPE_SCHEMA.format(records="string")
    )

    def with_fallback(primary_sql: str, fallback_sql: str) -> str:
        return f"CASE WHEN {_is_fully_parsed('usual')} THEN {primary_sql} WHEN {_is_fully_parsed('odd')} THEN {fallback_sql} END"

    def get_envelope_field(name: str) -> str:
        return with_fallback(f"usual.pages[1].{name}", f"odd.pages[1].{name}")

    return (
        pages.select(
            *passthrough_columns,
            prevent_inlining(F.expr(primary_parse_sql)).alias("usual"),
        )
        .select("*", prevent_inlining(F.expr(fallback_parse_sql)).alias("odd"))
        .selectExpr(
            *passthrough_columns,
            f"coalesce({_is_fully_parsed('usual')} OR {_is_fully_parsed('odd')}, false) AS good",
            f"{get_envelope_field('done')} AS done",
            f"{get_envelope_field('nextRecordsUrl')} AS link",
            f"{get_envelope_field('totalSize')} AS total",
            f"{with_fallback('usual.pages[1].records', fallback_records_sql)} AS found",
        )
        .selectExpr(
            *passthrough_columns,
            "good",
            f"done <=> {json_values.FALSE} AS has_more",
            f"coalesce(link != '' AND {json_values.is_string('link')}, false) AS has_link",
            f"CAST({conversion.convert('total', 'decimal(18,0)')} AS bigint) AS total_size",
            "coalesce(found, array()) AS records",
        )
    )


def _deduplicate_map_keys(records_sql: str) -> str:
    """Build SQL that keeps the last value of each duplicate key in every record.

    ``from_json`` retains duplicate keys, and a map lookup would return the first value. Most
    records have the same keys as the previous record, so they skip the duplicate check.
    """
    records_with_changed_keys = f"filter({records_sql}, (fields, place) -> NOT map_keys(fields) <=> map_keys(get({records_sql}, place - 1)))"
    has_duplicates = f"exists({records_with_changed_keys}, fields -> size(array_distinct(map_keys(fields))) < size(fields))"
    is_last_occurrence = "NOT array_contains(slice(map_keys(fields), place + 2, size(fields)), entry.key)"
    deduplicated_map = f"map_from_entries(filter(map_entries(fields), (entry, place) -> {is_last_occurrence}))"
    return f"IF({has_duplicates}, transform({records_sql}, fields -> {deduplicated_map}), {records_sql})"


def _wrap_with_sentinels(body_sql: str) -> str:
    sentinel_json = f'{{"seal":"{json_values.SENTINEL}"}}'
    return (
        f"""concat('{{"pages":[{sentinel_json},', {body_sql}, ',{sentinel_json}]}}')"""
    )


def _build_from_json_sql(wrapped_sql: str, envelope_schema: str) -> str:
    schema = f"pages array<struct<seal: string, {envelope_schema}>>, unreadable string"
    return f"from_json({wrapped_sql}, '{schema}', {json_values.STRICT_OPTIONS})"


def _is_fully_parsed(parsed_sql: str) -> str:
    has_sentinels = " AND ".join(
        f"get({parsed_sql}.pages, {index}).seal = '{json_values.SENTINEL}'"
        for index in (0, 2)
    )
    return f"({parsed_sql}.unreadable IS NULL AND {has_sentinels} AND get({parsed_sql}.pages, 1) IS NOT NULL)"
