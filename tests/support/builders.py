"""Builders for synthetic rows, source records and pages."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.spec import TableSpec
from estatemirror.sources.dataset import SCHEMAS

SPECS = {spec.name: spec for spec in ALL_TABLES}
STORED_AT = datetime(2025, 1, 1)
FETCHED_AT = datetime(2025, 3, 2, 2)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class JsonNumber(str):
    """A JSON number literal that is serialized verbatim."""


def to_json(value, gap: str = "", ascii_only: bool = False) -> str:
    """Serialize ``value`` to JSON, with ``gap`` around every colon and after every comma."""
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, dict):
        members = (
            f"{json.dumps(key)}{gap}:{gap}{to_json(item, gap, ascii_only)}"
            for key, item in value.items()
        )
        return "{" + f",{gap}".join(members) + "}"
    if isinstance(value, list):
        return (
            "[" + f",{gap}".join(to_json(item, gap, ascii_only) for item in value) + "]"
        )
    return json.dumps(value, ensure_ascii=ascii_only)


def row(spec: TableSpec, key: str, **columns) -> dict:
    """Build a stored row with all required columns populated."""
    defaults = {
        c.name: STORED_AT if c.data_type == "timestamp_ntz" else "x"
        for c in spec.columns
        if c.required
    }
    return defaults | {"id": key, "name": f"stored {key}"} | columns


def record(spec: TableSpec, key: str | None, **fields) -> dict:
    """Build a valid source record. ``fields`` accepts either column names or source field names."""
    defaults = {"attributes": {"type": spec.source_object, "url": f"/records/{key}"}}
    for column in spec.loaded:
        placeholder = (
            "2025-03-02T01:00:00.000+0000"
            if column.data_type == "timestamp_ntz"
            else "x"
        )
        defaults[column.source] = placeholder if column.required else None
    source_names = {column.name: column.source for column in spec.loaded}
    return (
        defaults
        | {"Id": key, "Name": f"fetched {key}"}
        | {source_names.get(name, name): fields[name] for name in fields}
    )


def page(
    page_id: int,
    spec: TableSpec,
    records=(),
    *,
    envelope: dict | None = None,
    **columns,
) -> dict:
    """Build a landed page. Defaults to a single-page cursor in run 1; override with ``columns``."""
    return {
        "page_id": page_id,
        "run_id": 1,
        "object_name": spec.source_object,
        "cursor_id": page_id,
        "page_no": 0,
        "fetched_at": FETCHED_AT,
        "http_status": 200,
        "body": to_json((envelope or {"done": True}) | {"records": list(records)}),
    } | columns


def run(
    run_id: int,
    mode: str = "full",
    started_at: datetime = FETCHED_AT,
    lookback_hours: int | None = None,
) -> dict:
    return {
        "run_id": run_id,
        "run_mode": mode,
        "started_at": started_at,
        "lookback_hours": lookback_hours,
    }


def arrow_schema(table: str) -> pa.Schema:
    def to_arrow_type(type_name: str) -> pa.DataType:
        return _ARROW_TYPES.get(type_name) or pa.decimal128(
            *map(int, type_name[len("decimal(") : -1].split(","))
        )

    return pa.schema(
        (name, to_arrow_type(type_name))
        for name, type_name in map(str.split, SCHEMAS[table].split(", "))
    )


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table)), path)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)
