"""Validate landed records against their table specs and convert them to typed rows.

Nearly all records pass on a fast path that uses one regex per table. The rest are validated field
by field against rules embedded in the query plan as a constant map. This validates all tables in a
single scan with no shuffle, and keeps the expression small however wide the tables are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.functions import conversion, json_values
from estatemirror.functions.columns import prevent_inlining, let
from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.site import apply_source_field_overrides
from estatemirror.model.spec import TableSpec
from estatemirror.sources.records import explode_records

FIELD_MISSING = "field_missing"
NULL_VALUE = "null_value"
TOO_LONG = "too_long"
NOT_CASTABLE = "not_castable"

VALIDATION_ERRORS_TYPE = (
    "array<struct<column_name: string, problem: string, value: string>>"
)

# In ``texts``, values of all other types keep the prefix that marks a number or boolean, which avoids an extra pass.
_JSON_STRING_TYPES = ("string", "date", "timestamp_ntz")
_RULE_TYPE = (
    "struct<column_name: string, data_type: string, max_length: int, required: boolean>"
)


def validate_records(
    records: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Add validation errors, state and source values to landed records.

    ``faults`` has one ``(column_name, problem, value)`` for each loaded column whose field is
    missing, null but required, too long, or not castable to its type because of format or range.
    ``state`` is ``deleted`` for deleted records, ``invalid`` for others with errors, and otherwise ``usable``.
    ``texts`` holds the loaded fields in column order, for use by ``typed_column_exprs``.
    """
    specs = apply_source_field_overrides(records.sparkSession, specs)
    validation_sql = f"coalesce({case_by_table(specs, _fast_path_validation_sql)}, {_field_validation_sql(specs)})"
    return records.select(
        "*", prevent_inlining(F.expr(validation_sql)).alias("verdict")
    ).selectExpr(
        *records.columns,
        "verdict.*",
        "CASE WHEN deleted THEN 'deleted' WHEN size(verdict.faults) > 0 THEN 'invalid' ELSE 'usable' END AS state",
    )


def get_non_deleted_records(
    pages: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return the non-deleted records in ``pages`` with their validation results."""
    return validate_records(explode_records(pages, specs).where("NOT deleted"), specs)


def get_valid_records(
    pages: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES
) -> DataFrame:
    """Return the non-deleted records in ``pages`` that have no validation errors."""
    return get_non_deleted_records(pages, specs).where("size(faults) = 0")


def typed_column_exprs(
    spec: TableSpec, column_names: Sequence[str] | None = None
) -> list[str]:
    """Build select expressions that convert one table's validated records to typed columns (all by default)."""
    return [
        f"{typed_value_sql(spec, name)} AS {name}"
        for name in column_names or spec.names
    ]


def shared_column_exprs(specs: Sequence[TableSpec], *column_names: str) -> list[str]:
    """Build select expressions for typed columns shared by all tables in a mixed set of records."""
    return [
        f"{case_by_table(specs, lambda spec: typed_value_sql(spec, name))} AS {name}"
        for name in column_names
    ]


def typed_value_sql(spec: TableSpec, column_name: str) -> str:
    """Build SQL for one typed column of a valid record. Defaults apply only to columns that are never loaded."""
    column = spec[column_name]
    if column.source is None:
        return f"CAST({column.default or 'NULL'} AS {column.data_type})"
    if column.max_length:
        # Truncation is safe because a valid record has only trailing spaces beyond the limit.
        return (
            f"substring({source_text_sql(spec, column_name)}, 1, {column.max_length})"
        )
    return conversion.cast(source_text_sql(spec, column_name), column.data_type)


def source_text_sql(spec: TableSpec, column_name: str) -> str:
    """Build SQL for the original source text of a loaded column in a validated record."""
    column = spec[column_name]
    text_sql = f"texts[{spec.loaded.index(column)}]"
    return (
        text_sql
        if column.data_type in _JSON_STRING_TYPES
        else f"substring({text_sql}, 2)"
    )


def case_by_table(
    specs: Sequence[TableSpec], build_sql: Callable[[TableSpec], str]
) -> str:
    """Build SQL that selects an expression based on the row's ``table_name``."""
    if len(specs) == 1:
        return build_sql(specs[0])
    return (
        "CASE table_name "
        + " ".join(f"WHEN '{spec.name}' THEN {build_sql(spec)}" for spec in specs)
        + " END"
    )


def _fast_path_validation_sql(spec: TableSpec) -> str:
    """Build SQL that returns a passing result if the fields are in the requested order and match the regex, else null."""
    source_fields = ", ".join(f"'{column.source}'" for column in spec.loaded)
    start_index = f"greatest(CAST(array_position(map_keys(fields), '{spec.loaded[0].source}') AS int), 1)"
    keys, raw_values = (
        f"slice({map_func}(fields), {start_index}, {len(spec.loaded)})"
        for map_func in ("map_keys", "map_values")
    )
    pattern = r"\x01".join(
        f"(?:{'' if column.required else '=|'}{conversion.fast_path_pattern(column)})"
        for column in spec.loaded
    )
    return rf"""IF(
        {keys} = array({source_fields}) AND array_join({raw_values}, char(1), {json_values.NULL}) RLIKE r'\A{pattern}\z',
        named_struct('faults', array(), 'texts', {raw_values}),
        NULL)"""


def _field_validation_sql(specs: Sequence[TableSpec]) -> str:
    rules_sql = case_by_table(specs, _rules_map_sql)
    fields_sql = f"transform_values(coalesce(fields, map()), (field, raw) -> coalesce(raw, {json_values.NULL}))"
    display_sql = (
        f"IF(raw = {json_values.NULL}, NULL, {json_values.as_display_text('raw')})"
    )
    cell_sql = f"named_struct('column_name', rule.column_name, 'problem', {_error_code_sql('raw', specs)}, 'value', {display_sql})"
    # map_zip_with emits the first map's keys first, which keeps the cells in column order.
    cells_sql = f"map_values(map_zip_with({rules_sql}, {fields_sql}, (field, rule, raw) -> IF(rule IS NULL, NULL, {cell_sql})))"
    text_sql = (
        f"IF(rule.data_type IN {_JSON_STRING_TYPES}, cell.value, '=' || cell.value)"
    )
    result_sql = f"""named_struct(
        'faults', filter(cells, cell -> cell.problem IS NOT NULL),
        'texts', zip_with(cells, map_values({rules_sql}), (cell, rule) -> {text_sql}))"""
    return let("cells", cells_sql, result_sql)


def _rules_map_sql(spec: TableSpec) -> str:
    rules = {
        column.source: {
            "column_name": column.name,
            "data_type": column.data_type,
            "max_length": column.max_length,
            "required": column.required,
        }
        for column in spec.loaded
    }
    return f"from_json('{json.dumps(rules)}', 'map<string, {_RULE_TYPE}>')"


def _error_code_sql(raw_value: str, specs: Sequence[TableSpec]) -> str:
    non_string_types = sorted(
        {column.data_type for spec in specs for column in spec.loaded} - {"string"}
    )
    cast_checks = " ".join(
        f"WHEN rule.data_type = '{data_type}' AND {conversion.convert(raw_value, data_type)} IS NULL THEN '{NOT_CASTABLE}'"
        for data_type in non_string_types
    )
    return f"""CASE
        WHEN {raw_value} IS NULL THEN '{FIELD_MISSING}'
        WHEN {raw_value} = {json_values.NULL} THEN IF(rule.required, '{NULL_VALUE}', NULL)
        WHEN rule.data_type = 'string' THEN CASE
            WHEN {json_values.is_nested(raw_value)} THEN '{NOT_CASTABLE}'
            WHEN octet_length({raw_value}) > rule.max_length
                AND length(rtrim({json_values.as_text(raw_value)})) > rule.max_length THEN '{TOO_LONG}'
        END
        {cast_checks}
    END"""
