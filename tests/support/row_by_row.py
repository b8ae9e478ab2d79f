"""Reference implementation that computes expected job output row by row in plain Python.

It shares only the table specs with the library. Each public method of ``ReferenceModel`` is named
after a job and produces that job's expected rows.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache, cached_property
from itertools import combinations

import pyarrow.parquet as pq

from estatemirror.model.entities import (
    ACCOUNTS,
    ALL_TABLES,
    LINKS,
    OBJEKTS,
    ROLE_COLUMNS,
    SYNCED_TABLES,
    UNITS,
)
from estatemirror.model.spec import ColumnSpec, TableSpec
from tests.support.builders import JsonNumber, to_json

UPDATED_COLUMNS = ("name", "last_modified_by_id", "last_modified_date")
PARENT_AND_AMOUNT_COLUMNS = {
    "accounts": ("parent_id", "account_balance"),
    "objekts": ("eigentumer__c", "anzahl_we__c"),
    "units": ("objekt__c", "wohnflache__c"),
}


def parse_json(text: str):
    return json.loads(text, parse_float=JsonNumber, parse_int=JsonNumber)


def as_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else to_json(value)


def parse_timestamp(value) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(value)
            if re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d", value)
            else None
        )
    except (TypeError, ValueError):
        return None


def cast_value(value, data_type: str):
    """Cast a value to ``data_type``, returning None if the cast fails."""
    if value is None or isinstance(value, (dict, list)):
        return None
    if data_type == "string":
        return as_text(value)
    if data_type == "boolean" or isinstance(value, bool):
        return value if data_type == "boolean" and isinstance(value, bool) else None
    if data_type == "timestamp_ntz":
        return parse_timestamp(value) and parse_timestamp(value).replace(tzinfo=None)
    if data_type == "date":
        return (
            date.fromisoformat(value)
            if len(value) == 10 and parse_timestamp(f"{value}T00:00")
            else None
        )
    if not isinstance(value, JsonNumber) and not re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    ):
        return None
    precision, scale = (
        map(int, re.findall(r"\d+", data_type)) if data_type != "int" else (10, 0)
    )
    if abs(Decimal(value)) > 10**precision:
        return None
    number = Decimal(value).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=60)
    )
    if data_type == "int":
        return int(number) if -(2**31) <= number < 2**31 else None
    return number + 0 if abs(number) < 10 ** (precision - scale) else None


def problem(fields: dict, column: ColumnSpec) -> str | None:
    if column.source not in fields:
        return "field_missing"
    if fields[column.source] is None:
        return "null_value" if column.required else None
    value = cast_value(fields[column.source], column.data_type)
    if value is None:
        return "not_castable"
    return (
        "too_long"
        if column.max_length and len(value.rstrip(" ")) > column.max_length
        else None
    )


def envelope(page: dict) -> dict | None:
    try:
        body = parse_json(page["body"])
    except ValueError:
        return None
    return body if page["http_status"] == 200 and isinstance(body, dict) else None


def extract_error_fields(body: str) -> list[str | None]:
    try:
        error = parse_json(body)
    except ValueError:
        error = None
    error = error[0] if isinstance(error, list) and error else error
    values = [
        error.get(key) if isinstance(error, dict) else None
        for key in ("errorCode", "message")
    ]
    return [value if type(value) is str else None for value in values]


def get_page_records(page: dict) -> list:
    records = (envelope(page) or {}).get("records")
    return records if isinstance(records, list) else []


def cutoff(run: dict) -> datetime:
    hours = 24 if run["lookback_hours"] is None else run["lookback_hours"]
    return (run["started_at"] - timedelta(hours=hours)).replace(microsecond=0)


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        current = [i]
        for j, char_b in enumerate(b):
            current.append(
                min(
                    previous[j] + (char_a != char_b),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


@dataclass
class LandedRecord:
    page: dict
    position: int
    spec: TableSpec
    element: object

    def __post_init__(self):
        self.fields = self.element if isinstance(self.element, dict) else {}
        self.table, self.run_id, self.fetched_at = (
            self.spec.name,
            self.page["run_id"],
            self.page["fetched_at"],
        )
        self.place = (self.page["page_id"], self.position)
        self.source_id = as_text(self.fields.get("Id"))
        self.deleted = self.fields.get("IsDeleted") is True
        self.problems = {
            column: error
            for column in self.spec.loaded
            if (error := problem(self.fields, column))
        }
        self.usable = not self.deleted and not self.problems
        self.row = {column.name: self._typed(column) for column in self.spec.columns}
        self.id = self.row["id"]
        modified = parse_timestamp(self.fields.get("LastModifiedDate"))
        self.modified_at = modified and modified.replace(tzinfo=None) - (
            modified.utcoffset() or timedelta()
        )

    def _typed(self, column: ColumnSpec):
        if column.source is None:
            return False if column.data_type == "boolean" else None
        value = (
            None
            if column in self.problems
            else cast_value(self.fields[column.source], column.data_type)
        )
        return value[: column.max_length] if isinstance(value, str) else value

    def in_batch_of(self, run: dict) -> bool:
        too_old = (
            run["run_mode"] == "incremental"
            and self.modified_at
            and self.modified_at <= cutoff(run)
        )
        return self.run_id == run["run_id"] and not self.deleted and not too_old


def apply(tables: dict, record: LandedRecord, check_keys: bool = True) -> str:
    """Upsert one valid record and return the outcome: "inserted", "updated" or "orphan"."""
    table, row = tables[record.table], record.row
    if record.id in table:
        old = table[record.id]
        action = "updated" if old["action"] == "kept" else old["action"]
        table[record.id] = (
            old
            | {name: row[name] for name in UPDATED_COLUMNS}
            | {"action": action, "run": record.run_id}
        )
        return "updated"
    for key in record.spec.foreign_keys if check_keys else ():
        is_self_reference = key.parent == record.table and row[key.name] == record.id
        if (
            row[key.name] is not None
            and row[key.name] not in tables[key.parent]
            and not is_self_reference
        ):
            return "orphan"
    table[record.id] = row | {"action": "inserted", "run": record.run_id}
    return "inserted"


def iter_overview_rows(tables: dict, *extra_columns: str, amount: bool = True):
    for name, detail_columns in PARENT_AND_AMOUNT_COLUMNS.items():
        for row in tables[name].values():
            yield name, *(
                row[column]
                for column in (
                    "id",
                    *UPDATED_COLUMNS,
                    *detail_columns[: 1 + amount],
                    *extra_columns,
                )
            )


def walk_cursor(pages: list[dict], obey_done: bool = True) -> tuple[list[dict], str]:
    """Paginate through one cursor and return the successfully read pages and the stop reason."""
    read_pages = []
    while True:
        attempts = [page for page in pages if page["page_no"] == len(read_pages)]
        if not attempts:
            return read_pages, "missing_page"
        if (body := envelope(attempts[0])) is None:
            return read_pages, "bad_page"
        read_pages.append(attempts[0])
        if obey_done and body.get("done") is not False:
            return read_pages, "done"
        if not body.get("nextRecordsUrl"):
            return read_pages, "no_link"


@cache
def model_of(data_dir: str) -> ReferenceModel:
    return ReferenceModel(data_dir)


class ReferenceDataset:
    def __init__(self, data_dir: str):
        self.read = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self.specs = {spec.source_object: spec for spec in ALL_TABLES}
        pages = sorted(self.read("api_pages"), key=lambda page: page["page_id"])
        self.pages = [page for page in pages if page["object_name"] in self.specs]

    @cached_property
    def landed(self) -> list[LandedRecord]:
        return [
            LandedRecord(page, position, self.specs[page["object_name"]], element)
            for page in self.pages
            for position, element in enumerate(get_page_records(page))
        ]

    def live(self, *specs: TableSpec) -> list[LandedRecord]:
        names = [spec.name for spec in specs or ALL_TABLES]
        return [
            record
            for record in self.landed
            if not record.deleted and record.table in names
        ]

    def usable(self, *specs: TableSpec) -> list[LandedRecord]:
        return [record for record in self.live(*specs) if record.usable]

    def runs(self, *modes: str) -> list[dict]:
        return sorted(
            (run for run in self.read("sync_runs") if run["run_mode"] in modes),
            key=lambda r: r["run_id"],
        )

    def stored(self) -> dict[str, dict[str, dict]]:
        initial_state = {"action": "kept", "run": None}
        return {
            spec.name: {row["id"]: row | initial_state for row in self.read(spec.name)}
            for spec in ALL_TABLES
        }

    def faults(self, error_type: str):
        for record in self.live():
            for column in (
                column
                for column, error in record.problems.items()
                if error == error_type
            ):
                yield (
                    *record.place,
                    column.name,
                    record.table,
                    record.source_id,
                ), column, record.fields

    def sync(
        self, runs: list[dict], tables: dict | None = None
    ) -> tuple[dict, list[tuple]]:
        tables, ledger = tables or self.stored(), []
        for run in runs:
            aborted = False
            for spec in SYNCED_TABLES:
                batch = [
                    record for record in self.live(spec) if record.in_batch_of(run)
                ]
                pages = [
                    p
                    for p in self.pages
                    if (p["run_id"], p["object_name"])
                    == (run["run_id"], spec.source_object)
                ]
                rows_before, staged = len(tables[spec.name]), tables | {
                    spec.name: dict(tables[spec.name])
                }
                if aborted:
                    status = "skipped"
                elif None in map(envelope, pages) or any(
                    r.problems or apply(staged, r) == "orphan" for r in batch
                ):
                    status, aborted = "failed", True
                else:
                    status = "committed" if batch else "empty"
                    tables = staged
                rows_after = len(tables[spec.name])
                ledger.append(
                    (
                        run["run_id"],
                        spec.name,
                        status,
                        len(batch),
                        rows_after - rows_before,
                        rows_after,
                    )
                )
        return tables, ledger

    def merge(self, tables: dict, *specs: TableSpec, check_keys: bool = False) -> dict:
        for record in self.usable(*specs):
            apply(tables, record, check_keys)
        return tables


class ReferenceModel(ReferenceDataset):
    def page_records_scan(self):
        for records in group_by(self.landed, lambda r: (r.run_id, r.table)).values():
            for seq, r in enumerate(records):
                field_count = sum(not key.startswith("attributes") for key in r.fields)
                yield *r.place, r.run_id, r.table, seq, r.source_id, field_count, to_json(
                    r.element
                )

    def land_api_pages(self):
        for run in self.runs("full", "incremental", "extract"):
            object_names = [
                spec.source_object
                for spec in ([LINKS] if run["run_mode"] == "extract" else SYNCED_TABLES)
            ]
            run_pages = [
                p
                for p in self.pages
                if p["run_id"] == run["run_id"] and p["object_name"] in object_names
            ]
            for pages in group_by(run_pages, lambda page: page["cursor_id"]).values():
                read_pages, stop_reason = walk_cursor(pages)
                failed_pages = [
                    page for page in pages if page["page_no"] == len(read_pages)
                ][: stop_reason == "bad_page"]
                for page in read_pages + failed_pages:
                    metadata = [
                        page[name]
                        for name in (
                            "run_id",
                            "object_name",
                            "cursor_id",
                            "page_no",
                            "http_status",
                        )
                    ]
                    since = cutoff(run) if run["run_mode"] == "incremental" else None
                    yield *metadata, hashlib.sha256(
                        page["body"].encode()
                    ).hexdigest(), since

    def failed_requests(self):
        cutoffs = {run["run_id"]: cutoff(run) for run in self.runs("incremental")}
        for page in (
            page
            for page in self.pages + self.read("export_pages")
            if envelope(page) is None
        ):
            spec, since = self.specs.get(page.get("object_name")), cutoffs.get(
                page.get("run_id")
            )
            query = "SELECT Id, Name, FirstName, LastName, IsPersonAccount FROM Account"
            if spec:
                query = f"SELECT {', '.join(c.source for c in spec.loaded)} FROM {spec.source_object}"
                query += " WHERE IsDeleted = false" + (
                    f" AND LastModifiedDate > {since.isoformat()}Z" if since else ""
                )
            status = page["http_status"]
            reason = {400: "bad_query", 401: "unauthorized", 200: "unreadable"}.get(
                status, "http_error"
            )
            location = (
                "sync" if spec else "export",
                page["page_id"],
                page.get("run_id"),
                (spec or ACCOUNTS).name,
            )
            yield *location, status, reason, *extract_error_fields(page["body"]), page[
                "body"
            ], since, query

    def api_paged_scan(self):
        for cursor_id, pages in group_by(
            self.pages, lambda page: page["cursor_id"]
        ).items():
            read_pages, stop_reason = walk_cursor(pages)
            records = [
                (page, element)
                for page in read_pages
                for element in get_page_records(page)
                if "page" not in stop_reason
            ]
            for seq, (page, element) in enumerate(records):
                key = as_text(element.get("Id")) if isinstance(element, dict) else None
                yield cursor_id, seq, page["page_id"], page["object_name"], key

    def paging_audit(self):
        for cursor_id, pages in group_by(
            self.pages, lambda page: page["cursor_id"]
        ).items():
            read_pages, stop_reason = walk_cursor(pages)
            record_count = sum(len(get_page_records(page)) for page in read_pages)
            total = (
                cast_value(envelope(read_pages[0]).get("totalSize"), "int")
                if read_pages
                else None
            )
            yield cursor_id, stop_reason, len(pages), len(
                read_pages
            ), record_count, total, (None if total is None else total - record_count)

    def account_json_export(self):
        pages = sorted(self.read("export_pages"), key=lambda page: page["page_id"])
        for cursor in group_by(pages, lambda page: page["cursor_id"]).values():
            for fields in (
                element
                for page in walk_cursor(cursor, obey_done=False)[0]
                for element in get_page_records(page)
            ):
                names = ("Id", "Name", "FirstName", "LastName", "IsPersonAccount")
                yield *map(fields.get, names), *map(
                    fields.get("attributes", {}).get, ("type", "url")
                )

    def json_export(self):
        for spec in ALL_TABLES:
            ids = [record.source_id for record in self.landed if record.spec is spec]
            yield f"{spec.name}_records", len(ids), len(ids) - ids.count(None)

    def sync_run_counts(self):
        batches = group_by(self.landed, lambda r: (r.run_id, r.table))
        for key, pages in group_by(
            self.pages, lambda p: (p["run_id"], self.specs[p["object_name"]].name)
        ).items():
            records, bad_page_count = batches[key], [
                envelope(page) for page in pages
            ].count(None)
            deleted_count = sum(r.deleted for r in records)
            ids = [r.id for r in records if r.usable]
            invalid_count = len(records) - deleted_count - len(ids)
            yield *key, len(pages), bad_page_count, len(
                records
            ), deleted_count, invalid_count, len(ids), len(set(ids))

    def extract_accounts(self):
        return [(*r.place, *r.row.values()) for r in self.usable(ACCOUNTS)]

    def extract_objekts(self):
        return [(*r.place, *r.row.values()) for r in self.usable(OBJEKTS)]

    def extract_units(self):
        return [(*r.place, *r.row.values()) for r in self.usable(UNITS)]

    def extract_owner_relationships(self):
        return [(*r.place, *r.row.values()) for r in self.usable(LINKS)]

    def extract_fields(self):
        types = dict(
            Id="string",
            Name="string",
            OwnerId="string",
            IsDeleted="boolean",
            SystemModstamp="timestamp_ntz",
        )
        for r in self.landed:
            address = r.fields.get("BillingAddress")
            values = [
                cast_value(r.fields.get(name), data_type)
                for name, data_type in types.items()
            ]
            yield *r.place, r.spec.source_object, *values, (
                None if address is None else to_json(address)
            )

    def strip_metadata(self):
        for r in self.landed:
            data_fields = {
                key: value
                for key, value in r.fields.items()
                if not key.startswith("attributes")
            }
            yield *r.place, r.table, (
                to_json(data_fields) if isinstance(r.element, dict) else None
            )

    def map_fields(self):
        return [
            (*r.place, *(as_text(r.fields.get(c.source)) for c in OBJEKTS.loaded))
            for r in self.live(OBJEKTS)
        ]

    def coerce_types(self):
        for r in self.live(UNITS):
            yield *r.place, *(r.row[c.name] for c in UNITS.loaded), ",".join(
                column.name for column in r.problems
            )

    def fill_defaults(self):
        names = [
            column.name
            for column in ACCOUNTS.columns
            if column.default or not column.source
        ]
        return [
            (*r.place, r.id, *(r.row[name] for name in names))
            for r in self.usable(ACCOUNTS)
        ]

    def filter_not_deleted(self):
        return [(*r.place, r.run_id, r.table, r.source_id) for r in self.live()]

    def filter_modified_since(self):
        for run in self.runs("incremental"):
            for r in (
                record
                for record in self.landed
                if record.modified_at and record.in_batch_of(run)
            ):
                yield *r.place, r.run_id, r.table, r.source_id, r.modified_at, cutoff(
                    run
                )

    def check_fields_present(self):
        return [
            (*location, column.source)
            for location, column, _ in self.faults("field_missing")
        ]

    def check_not_null(self):
        return [location for location, _, _ in self.faults("null_value")]

    def check_length(self):
        for location, column, fields in self.faults("too_long"):
            yield *location, column.max_length, len(
                as_text(fields[column.source]).rstrip(" ")
            )

    def check_castable(self):
        return [
            (*location, as_text(fields[column.source]))
            for location, column, fields in self.faults("not_castable")
        ]

    def source_field_drift(self):
        for spec in ALL_TABLES:
            loaded = {column.source.lower(): column.source for column in spec.loaded}
            observed_fields = [
                (key, r.run_id)
                for r in self.landed
                if r.spec is spec
                for key in r.fields
            ]
            for key, occurrences in group_by(
                observed_fields, lambda occurrence: occurrence[0]
            ).items():
                if not key.startswith("attributes") and key not in loaded.values():
                    yield spec.name, key, len(occurrences), min(occurrences)[1], max(
                        occurrences
                    )[1], loaded.get(key.lower())

    def check_parent_key(self):
        stored = self.stored()["accounts"]
        for run_id, records in group_by(
            self.usable(ACCOUNTS), lambda r: r.run_id
        ).items():
            inserted = set()
            for r in records:
                if r.id in stored or r.id in inserted:
                    continue
                inserted.add(r.id)
                parent = r.row["parent_id"]
                if (
                    parent is not None
                    and parent not in stored
                    and parent not in inserted
                ):
                    parent_in_batch = any(other.id == parent for other in records)
                    yield run_id, r.id, parent, (
                        "parent_later" if parent_in_batch else "parent_missing"
                    )

    def collapse_batch(self):
        for (run_id, _), records in group_by(
            self.usable(UNITS), lambda r: (r.run_id, r.id)
        ).items():
            yield run_id, len(records), *(
                records[0].row
                | {name: records[-1].row[name] for name in UPDATED_COLUMNS}
            ).values()

    def upsert_partial(self):
        merged = self.merge(self.stored(), OBJEKTS)["objekts"]
        return [
            [row[name] for name in (*OBJEKTS.names, "action")]
            for row in merged.values()
        ]

    def sync_full(self):
        return iter_overview_rows(self.sync(self.runs("full")[:1])[0], "action")

    def sync_incremental(self):
        return iter_overview_rows(self.sync(self.runs("incremental")[:1])[0], "action")

    def reset_and_reload(self):
        return iter_overview_rows(
            self.sync(
                self.runs("full")[:1], {name: {} for name in PARENT_AND_AMOUNT_COLUMNS}
            )[0],
            "created_date",
        )

    def sync_run_ledger(self):
        return self.sync(self.runs("full", "incremental"))[1]

    def sync_restart(self):
        return iter_overview_rows(
            self.sync(self.runs("full", "incremental"))[0], "run", amount=False
        )

    def sync_stream(self):
        return iter_overview_rows(self.merge(self.stored(), *SYNCED_TABLES))

    def sync_to_database(self):
        return iter_overview_rows(
            self.merge({name: {} for name in PARENT_AND_AMOUNT_COLUMNS}, *SYNCED_TABLES)
        )

    def reload_database(self):
        reloaded = {row[:2]: row[2:-1] for row in self.reset_and_reload()}
        for key in (row[:2] for row in self.sync_to_database()):
            yield *key, "reloaded" if key in reloaded else "removed", *reloaded.get(
                key, [None] * 5
            )

    def repair_stored_rows(self):
        stored = self.stored()
        for spec in SYNCED_TABLES:
            latest_rows = {
                r.id: r.row
                for r in sorted(
                    self.usable(spec), key=lambda r: r.row["last_modified_date"]
                )
            }
            for key, row in stored[spec.name].items():
                source, outcome, changed = latest_rows.get(key), "unseen", []
                if source:
                    changed = [
                        column
                        for column in spec.loaded
                        if row[column.name] != source[column.name]
                    ]
                    violates_fk = any(
                        c.parent and source[c.name] not in (None, *stored[c.parent])
                        for c in changed
                    )
                    outcome = (
                        "blocked"
                        if violates_fk
                        else "repaired" if changed else "current"
                    )
                    outcome = (
                        "ahead"
                        if row["last_modified_date"] > source["last_modified_date"]
                        else outcome
                    )
                final_row, changed_count = (
                    (source, len(changed)) if outcome == "repaired" else (row, 0)
                )
                values = [
                    final_row[name]
                    for name in (
                        "name",
                        "last_modified_date",
                        *PARENT_AND_AMOUNT_COLUMNS[spec.name],
                    )
                ]
                yield spec.name, key, outcome, changed_count, *values

    def sync_owner_relationships(self):
        merged = self.merge(self.stored(), LINKS, check_keys=True)[LINKS.name]
        return [
            [row[name] for name in (*LINKS.names, "action")] for row in merged.values()
        ]

    def sync_quarantine(self):
        tables = self.stored()
        for spec in SYNCED_TABLES:
            for r in (record for record in self.landed if record.spec is spec):
                outcome = (
                    "deleted"
                    if r.deleted
                    else "invalid" if r.problems else apply(tables, r)
                )
                yield *r.place, r.table, r.source_id, outcome

    def propagate_source_deletes(self):
        stored = self.stored()
        delete_flags = {(r.table, r.source_id): r.deleted for r in self.landed}
        deleted_keys = {
            (table, key)
            for (table, key), deleted in delete_flags.items()
            if deleted and key in stored[table]
        }
        outcomes = {pair: "deleted" for pair in deleted_keys}
        for key, unit in stored["units"].items():
            if ("objekts", unit["objekt__c"]) in outcomes:
                outcomes.setdefault(("units", key), "cascaded")
        referenced_ids = {
            row["parent_id"]
            for key, row in stored["accounts"].items()
            if row["parent_id"] != key
        }
        for key, building in stored["objekts"].items():
            if ("objekts", key) not in outcomes:
                referenced_ids.update(building[role] for role in ROLE_COLUMNS)
        for key, link in stored[LINKS.name].items():
            if ("units", link["unit__c"]) in outcomes or (
                "objekts",
                link["parent_objekt__c"],
            ) in outcomes:
                outcomes.setdefault((LINKS.name, key), "cascaded")
            if (LINKS.name, key) not in outcomes:
                referenced_ids.add(link["owner__c"])
        for (table, key), outcome in outcomes.items():
            yield table, key, (
                "blocked" if table == "accounts" and key in referenced_ids else outcome
            )

    def replica_reconciliation(self):
        run_ids = [run["run_id"] for run in self.runs("full")[:1]]
        for spec in SYNCED_TABLES:
            source = {
                r.id: r.row["last_modified_date"]
                for r in self.usable(spec)
                if r.run_id in run_ids
            }
            stored = {
                row["id"]: row["last_modified_date"] for row in self.read(spec.name)
            }
            for key in source.keys() | stored.keys():
                stored_ts = stored.get(key)
                source_ts = source.get(key)
                if stored_ts != source_ts:
                    presence_status = (
                        "missing"
                        if not stored_ts
                        else "extra" if not source_ts else None
                    )
                    status = presence_status or (
                        "behind" if stored_ts < source_ts else "ahead"
                    )
                    yield spec.name, key, status, stored_ts, source_ts

    def frozen_column_drift(self):
        def format_value(value):
            if isinstance(value, datetime):
                return f"{value:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")
            if isinstance(value, Decimal):
                return f"{value:f}"
            return str(value) if isinstance(value, date) else as_text(value)

        for spec in SYNCED_TABLES:
            source = {r.id: r.row for r in self.usable(spec)}
            for stored in (row for row in self.read(spec.name) if row["id"] in source):
                for name in (
                    column.name
                    for column in spec.loaded
                    if column.name not in UPDATED_COLUMNS
                ):
                    if stored[name] != source[stored["id"]][name]:
                        yield spec.name, stored["id"], name, format_value(
                            stored[name]
                        ), format_value(source[stored["id"]][name])

    def objekts_missing_city(self):
        rows = [
            (b["id"], b["name"], b["address_street"], b["address_city"])
            for b in self.read("objekts")
        ]
        return [row for row in rows if row[3] is None]

    def accounts_with_email(self):
        rows = [
            (a["id"], a["name"], a["person_email"], a["phone"])
            for a in self.read("accounts")
        ]
        return [row for row in rows if row[2] is not None]

    def similar_account_pairs(self):
        names = ("name", "billing_street", "billing_postal_code")
        stored = self.read("accounts")
        accounts = sorted(
            (a["id"], *((a[name] or "").strip(" ").lower() for name in names))
            for a in stored
        )
        for address_group in group_by(
            filter(all, accounts), lambda account: account[2:]
        ).values():
            for a, b in combinations(address_group, 2):
                if (
                    abs(len(a[1]) - len(b[1])) <= 2
                    and (distance := edit_distance(a[1], b[1])) <= 2
                ):
                    yield a[0], b[0], distance

    def stale_overwrites(self):
        current = self.stored()
        for r in self.usable(*SYNCED_TABLES):
            old, current[r.table][r.id] = current[r.table].get(r.id), r.row
            timestamps = r.row["last_modified_date"], old and old["last_modified_date"]
            if old and timestamps[0] < timestamps[1]:
                yield *r.place, r.table, r.id, *timestamps, r.row["name"] != old["name"]

    def missed_changes(self):
        polls = self.runs("incremental")
        full_run_ids = [run["run_id"] for run in self.runs("full")]
        for table, key, modified_at in {
            (r.table, r.id, r.modified_at)
            for r in self.usable()
            if r.run_id in full_run_ids
        }:
            if any(cutoff(run) < modified_at for run in polls) and not any(
                cutoff(r) < modified_at <= r["started_at"] for r in polls
            ):
                later_runs = [
                    (run["started_at"], run["run_id"])
                    for run in polls
                    if run["started_at"] > modified_at
                ]
                yield table, key, modified_at, (
                    min(later_runs)[1] if later_runs else None
                )

    def account_load_waves(self):
        parents = {r.id: r.row["parent_id"] for r in reversed(self.usable(ACCOUNTS))}
        for key, parent in parents.items():
            path = [key]
            while path[-1] in parents and parents[path[-1]] not in (None, *path):
                path.append(parents[path[-1]])
            loadable = path[-1] in parents and parents[path[-1]] in (None, path[-1])
            yield key, parent, len(path) - 1 if loadable else None

    def account_version_history(self):
        rows = self.read("accounts") + [r.row for r in self.usable(ACCOUNTS)]
        for key, snapshots in group_by(rows, lambda row: row["id"]).items():
            versions = []
            for modified_at, row in sorted(
                {row["last_modified_date"]: row for row in snapshots}.items()
            ):
                values = [
                    row[name]
                    for name in ("name", "billing_city", "account_balance", "parent_id")
                ]
                if not versions or versions[-1][0] != values:
                    versions.append((values, modified_at))
            end_times = [modified_at for _, modified_at in versions[1:]] + [None]
            for version_no, ((values, valid_from), valid_to) in enumerate(
                zip(versions, end_times), start=1
            ):
                yield key, version_no, *values, valid_from, valid_to

    def stream_hourly_changes(self):
        timestamped = [record for record in self.landed if record.modified_at]
        windows = group_by(
            timestamped,
            lambda r: (
                r.table,
                r.modified_at.replace(minute=0, second=0, microsecond=0),
            ),
        )
        for key, records in windows.items():
            late_count = sum(
                r.fetched_at - r.modified_at > timedelta(hours=24) for r in records
            )
            yield *key, len(records), sum(r.deleted for r in records), late_count, max(
                r.fetched_at for r in records
            )

    def stream_unit_rollup(self):
        units = self.stored()["units"]
        for r in (record for record in self.landed if record.spec is UNITS):
            if r.deleted:
                units.pop(r.source_id, None)
            elif r.usable:
                units[r.id] = r.row
        for building_id, rows in group_by(
            units.values(), lambda row: row["objekt__c"]
        ).items():
            type_counts = Counter(row["type_of_unit__c"] for row in rows)
            yield building_id, len(rows), type_counts["apartment"], type_counts[
                "commercial"
            ], type_counts["parking"]

    def stream_units_awaiting_building(self):
        stored = self.stored()["objekts"]
        buildings = group_by(self.usable(OBJEKTS), lambda r: r.id)
        for (key, building_id), records in group_by(
            self.usable(UNITS), lambda r: (r.id, r.row["objekt__c"])
        ).items():
            if building_id not in stored:
                unit_ts = min(r.fetched_at for r in records)
                building_ts = min(
                    (r.fetched_at for r in buildings[building_id]), default=None
                )
                yield key, building_id, unit_ts, building_ts, (
                    "orphan"
                    if not building_ts
                    else "waited" if building_ts > unit_ts else "ready"
                )


MODELLED_JOBS = [name for name in vars(ReferenceModel) if not name.startswith("_")]
