"""Site-specific overrides for source field names, such as fields with the organisation's prefix."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from estatemirror.errors import UsageError
from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.spec import TableSpec

# Comma-separated overrides, e.g. "accounts.campaign__pc=Acme_campaign__pc, units.bauart__c=Construction__c".
SOURCE_FIELDS_CONF = "spark.estatemirror.sourceFields"


def apply_source_field_overrides(
    spark: SparkSession, specs: Sequence[TableSpec] = ALL_TABLES
) -> list[TableSpec]:
    """Return the table specs with the session's source field overrides applied to their loaded columns."""
    loaded_columns = {
        (spec.name, column.name) for spec in ALL_TABLES for column in spec.loaded
    }
    overrides = {}
    for entry in filter(
        None, map(str.strip, spark.conf.get(SOURCE_FIELDS_CONF, "").split(","))
    ):
        match = re.fullmatch(r"(\w+)\.(\w+)\s*=\s*(\w+)", entry)
        if not match or match.group(1, 2) not in loaded_columns:
            raise UsageError(
                f"{SOURCE_FIELDS_CONF} takes table.column=Field for loaded columns, not {entry!r}."
            )
        overrides[match.group(1, 2)] = match[3]

    def apply_overrides(spec: TableSpec) -> TableSpec:
        columns = (
            replace(
                column, source=overrides.get((spec.name, column.name), column.source)
            )
            for column in spec.columns
        )
        return replace(spec, columns=tuple(columns))

    return list(map(apply_overrides, specs))
