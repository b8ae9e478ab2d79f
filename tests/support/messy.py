"""Generate a small test dataset that combines many kinds of data quality issues.

All names, addresses, bank accounts and malformed responses are synthetic. Values are sampled from
small pools so that ties, duplicates, reference cycles and boundary dates are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from estatemirror.model.entities import (
    ACCOUNTS,
    ALL_TABLES,
    LINKS,
    OBJEKTS,
    ROLE_COLUMNS,
    UNIT_TYPES,
    UNITS,
)
from estatemirror.model.spec import TableSpec
from tests.support.builders import JsonNumber, page, record, row, run, to_json

EDGE_CASE_VALUES = [
    *map(
        JsonNumber,
        [
            "0",
            "-0.0",
            "12.0",
            "12.50",
            "2.5",
            "-2.5",
            "1e2",
            "1.5E-1",
            "999.994",
            "999.995",
            "1e400",
        ],
    ),
    *map(
        JsonNumber,
        [
            "57.50499999999999999999",
            "123456789012345678.5",
            "2147483647.4",
            "2147483647.5",
        ],
    ),
    *[
        "",
        " ",
        "-41.5",
        "57,5",
        " 7",
        "7\n",
        "1e2",
        "true",
        "null",
        "=",
        "=1",
        "=true",
        "{",
        '{"a":1}',
        "[1]",
    ],
    *[
        'say ":12,',
        "back\\",
        '\\"a\\":1',
        '"=1"',
        ":5",
        "\x01",
        "ü" * 18,
        "😀" * 18,
        "😀" * 19,
        "ab" + " " * 300,
    ],
    *[
        "x" * 81,
        "2024-02-29",
        "2025-02-29",
        "2025-04-31",
        "2025-3-1",
        "0000-01-01",
        "2025-03-09T02:30:00.000+0000",
    ],
    *[
        "2025-03-02T10:30:00Z",
        "2025-03-02T10:30:00.123456-05:30",
        "2025-03-02T10:30:00",
        "2025-03-02T24:30:00Z",
    ],
    *[
        None,
        None,
        True,
        False,
        {},
        [],
        {"a": [JsonNumber("1.10"), "=x", {"b": True}], "{": None},
        [JsonNumber("1")],
    ],
]
MALFORMED_BODIES = [
    "",
    "null",
    "[]",
    '[{"records":[]}]',
    "<html>",
    '{"records":[{"Id":"a"}',
    '{"done":true} x',
    "{}{}",
]
EDGE_CASE_BODIES = ["{}", '{"records":null}', '{"records":{"Id":"a"}}']
EDGE_CASE_BODIES += ['{"done":"false","nextRecordsUrl":"/n","records":"x"}']

_DATES = [
    None,
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 2, 28),
    date(2025, 3, 1),
]
_DATES += [
    date(2025, 3, 2),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 12, 31),
    date(2027, 1, 1),
]
_NAMES = [
    "Müller",
    "Mueller",
    " müller",
    "Muller ",
    "Miller",
    "MÜLLER GmbH",
    "Müller GmH",
    "a",
    "😀b",
    " ",
]
_CITIES = [None, "", " ", "Köln", "KÖLN ", "Bonn", "Bonn"]
_EMAILS = [None] * 12 + [
    "",
    " ",
    "KEINE@unbekannt.example",
    "Ä@x.example",
    "ä@x.example",
    " M1@X.example",
]
_EMAILS += [f"m{number}@x.example" for number in range(12)]
_TYPES = [*UNIT_TYPES, "apartment", "apartment", "Apartment", " parking", "", None]
_START = datetime(2025, 3, 8, 2, 0, 10, 500_000)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(random.Random(seed))
    stored = generator.stored_tables()
    modes = [
        "incremental",
        "full",
        "incremental",
        "extract",
        "incremental",
        "full",
        "incremental",
        "incremental",
    ]
    runs = [
        run(
            run_id,
            mode,
            _START + timedelta(hours=8 * run_id),
            generator.pick([None, 2, 6, 30]),
        )
        for run_id, mode in enumerate(modes, start=1)
    ]
    return stored | {
        "sync_runs": runs[::-1],
        "api_pages": generator.api_pages(runs),
        "export_pages": generator.export_pages(),
    }


class _MessyDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice
        sizes = {ACCOUNTS: 20, OBJEKTS: 8, UNITS: 25, LINKS: 90}
        self.stored_ids = {
            spec.name: [
                f"{letter}{number}"
                for number in range(size)
                for letter in (prefix, prefix.upper())
            ]
            for (spec, size), prefix in zip(sizes.items(), "abul")
        }
        self.fetched_ids = {spec.name: [] for spec in ALL_TABLES}

    def sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability

    def key(self, table: str, null: float = 0.1) -> str | None:
        if self.sometimes(null):
            return None
        return self.pick(
            ["", "nowhere"] if self.sometimes(0.1) else self.stored_ids[table]
        )

    def time(self) -> datetime:
        hours = self.chance.randrange(-4, 70)
        seconds = self.pick([0, 0, 1])
        return _START.replace(microsecond=0) + timedelta(hours=hours, seconds=seconds)

    def stored_tables(self) -> dict[str, list[dict]]:
        pick, key = self.pick, self.key
        areas = [None, *map(Decimal, ["0", "12.50", "12.50", "57.51", "80", "999.99"])]
        factories = {
            ACCOUNTS: lambda: {
                "name": pick(_NAMES),
                "parent_id": key("accounts", null=0.15),
                "account_balance": pick([None, None, Decimal(-3), Decimal(10**18 - 1)]),
                "account_source": pick([None, "Import", "import", "Web"]),
                "billing_street": pick([None, "Weg 1", " WEG 1", "Weg 2"]),
                "billing_postal_code": pick(["", "1", "1 ", "1"]),
                "bankverbindung_iban__c": pick(
                    [None] * 12 + [" ", "XX00 1", "xx001", "m1@x.example"]
                ),
                "person_email": pick(_EMAILS),
                pick(["email__c", "email_2__c", "email_2__pc"]): pick(_EMAILS),
            },
            OBJEKTS: lambda: {
                "objekt_id__c": pick([None, "", "7"]),
                "address_city": pick(_CITIES),
                "owner_id": key("accounts", null=0),
                "verwaltungsstatus__c": pick([None, "ended", "Ended", "active"]),
                **{
                    name: pick([None, 0, 3])
                    for name in ("anzahl_we__c", "anzahl_gew__c", "anzahl_stellplaz__c")
                },
                **{
                    role: key("accounts", null=0.3 if role == "eigentumer__c" else 0.85)
                    for role in ROLE_COLUMNS
                },
            },
            UNITS: lambda: {
                "objekt__c": key("objekts", null=0),
                "type_of_unit__c": pick(_TYPES),
                "wohnflache__c": pick(areas),
                "heizflache__c": pick([None, *areas]),
                "description__c": pick([None, "", "EG"]),
                "objekt_text__c": pick([None, "stored b1"]),
            },
            LINKS: lambda: {
                "owner__c": pick([key("accounts"), "a1", "A1", "a2", "a3", "a4"]),
                "unit__c": pick([key("units"), key("units"), "u1"]),
                "parent_objekt__c": key("objekts", null=0.3),
                "start_date__c": pick([date(1969, 12, 31), *_DATES[:8]]),
                "end_date__c": pick([date(9999, 12, 31), *_DATES]),
                "haus_unit_description__c": pick([None, "EG"]),
            },
        }
        tables = {
            spec.name: [
                row(spec, key, last_modified_date=self.time(), **factory())
                for key in self.stored_ids[spec.name]
            ]
            for spec, factory in factories.items()
        }
        tables["customer_contracts"] = [
            {
                "id": f"c{number}",
                "objekt__c": key("objekts", null=0),
                "unit__c": pick([key("units"), "u1"]),
                "contract_kind": pick(
                    ["management", "management", "SEV", "SEV", "sev", None]
                ),
                "start_date": pick(_DATES[:9]),
                "end_date": pick(_DATES),
            }
            for number in range(120)
        ]
        for name in (LINKS.name, "customer_contracts"):
            tables[name] += self.chance.choices(tables[name], k=30)
        return tables

    def record(self, spec: TableSpec, dirt: float, orphan_rate: float):
        pick = self.pick
        key = pick(
            self.stored_ids[spec.name][:12]
            + [f"new-{spec.name[0]}{number}" for number in range(16)]
        )
        self.fetched_ids[spec.name].append(key)
        fields = {
            "name": pick(_NAMES),
            "last_modified_by_id": pick(["x", "y"]),
            "last_modified_date": f"{self.time():%Y-%m-%dT%H:%M:%S}.000{pick(['+0000', '+0000', '+0100', '-0230'])}",
        }
        for column in (column for column in spec.foreign_keys if column.source):
            if self.sometimes(orphan_rate / len(spec.foreign_keys)):
                fields[column.name] = (
                    f"new-{column.parent[0]}{self.chance.randrange(20)}"
                )
            elif column.required or self.sometimes(1 / len(spec.foreign_keys) * 0.7):
                parent_ids = (
                    self.fetched_ids[column.parent] if self.sometimes(0.3) else None
                )
                fields[column.name] = pick(parent_ids or self.stored_ids[column.parent])
        fields |= {
            ACCOUNTS: {
                "billing_city": pick(_CITIES),
                "account_balance": pick([None, JsonNumber("-2.5"), "7"]),
            },
            OBJEKTS: {
                "anzahl_we__c": pick([None, JsonNumber("3.0")]),
                "address_city": pick(_CITIES),
            },
            UNITS: {
                "type_of_unit__c": pick(_TYPES),
                "wohnflache__c": pick([None, JsonNumber("57.505"), JsonNumber("12.5")]),
            },
            LINKS: {
                "start_date__c": pick([None, "2024-02-29"]),
                "active__c": pick([None, True, False]),
            },
        }[spec]
        if self.sometimes(0.3):
            fields["IsDeleted"] = pick([True, True, False, None, "true"])
        payload = record(spec, key, **fields)
        if self.sometimes(0.2):
            payload[
                pick(
                    [
                        "attributes_x",
                        "Attributes_y",
                        "NAME",
                        "BillingAddress",
                        "SystemModstamp",
                    ]
                )
            ] = pick(EDGE_CASE_VALUES)
        if self.sometimes(dirt):
            data_type = pick(
                [
                    column.data_type
                    for column in spec.loaded
                    if self.sometimes(0.2) or not column.max_length
                ]
            )
            payload[
                pick(
                    [
                        column.source
                        for column in spec.loaded
                        if column.data_type == data_type
                    ]
                )
            ] = pick(EDGE_CASE_VALUES)
        if self.sometimes(dirt / 6):
            payload[pick(["Id", "Name", "CreatedDate"])] = None
        if self.sometimes(dirt / 6):
            payload[pick(["Name", "CreatedById"])] = pick(
                ["😀" * 19, "x" * 80 + "  ", "ü" * 256 + " "]
            )
        if self.sometimes(dirt / 6):
            del payload[pick(list(payload))]
        if self.sometimes(0.1):
            payload = dict(self.chance.sample(list(payload.items()), len(payload)))
        return (
            pick([None, JsonNumber("5"), "text", [payload], True])
            if self.sometimes(dirt / 20)
            else payload
        )

    def cursor(self, records: list, dirt: float) -> list[dict]:
        pages, count = [], self.chance.randint(1, 4)
        for page_no in range(count):
            envelope = {
                "done": page_no == count - 1,
                "totalSize": JsonNumber(len(records)),
            }
            if page_no < count - 1:
                envelope["nextRecordsUrl"] = (
                    self.pick(["", None]) if self.sometimes(0.1) else "/next"
                )
            envelope["records"] = records[
                page_no * len(records) // count : (page_no + 1) * len(records) // count
            ]
            if self.sometimes(0.1):
                del envelope[self.pick(list(envelope))]
            body = to_json(
                envelope,
                self.pick(["", "", " ", "\n\t"]),
                ascii_only=self.sometimes(0.3),
            )
            response = {"page_no": page_no, "http_status": 200, "body": body}
            faults = [
                [],
                [response | {"http_status": 500}],
                [response | {"body": self.pick(MALFORMED_BODIES)}, response],
            ]
            faults.append([response | {"body": self.pick(EDGE_CASE_BODIES)}])
            pages += (
                self.pick(faults)
                if self.sometimes(dirt / 2)
                else [response] * self.pick([1] * 8 + [2])
            )
        return pages

    def api_pages(self, runs: list[dict]) -> list[dict]:
        cursors = []
        # The last two runs arrive out of order.
        for sync_run in runs[:-2] + runs[:-3:-1]:
            if sync_run is runs[1]:
                cursors += self._self_contained(sync_run)
                continue
            for spec in ALL_TABLES:
                dirt = (
                    0.6
                    if sync_run["run_mode"] == "extract"
                    else self.pick([0, 0, 0, 0, 0, 0.3])
                )
                orphan_rate = (
                    0.6 if sync_run["run_mode"] == "extract" else self.pick([0, 0, 0.2])
                )
                for _ in range(
                    8
                    if sync_run["run_mode"] == "extract"
                    else self.pick([0, 1, 1, 2, 2])
                ):
                    records = [
                        self.record(spec, dirt, orphan_rate)
                        for _ in range(self.chance.randrange(14))
                    ]
                    fetched_at = sync_run["started_at"] + timedelta(
                        microseconds=self.pick([0, 500_000, 1_500_700])
                    )
                    metadata = {
                        "run_id": sync_run["run_id"],
                        "object_name": spec.source_object,
                        "fetched_at": fetched_at,
                    }
                    cursors.append(
                        [page | metadata for page in self.cursor(records, dirt)]
                    )
        unmapped_metadata = {
            "run_id": 1,
            "object_name": "Contact",
            "fetched_at": _START,
        }
        cursors.append(
            [page | unmapped_metadata for page in self.cursor([{"Id": "a1"}], 0)]
        )
        return self._numbered(cursors)

    def _self_contained(self, sync_run: dict) -> list[list[dict]]:
        """Build cursors whose foreign keys only reference IDs already seen in the run, so it can load empty tables."""
        cursors = []
        seen_ids = {spec.name: [] for spec in ALL_TABLES}
        for spec in ALL_TABLES:
            records = [
                self.record(spec, 0, 0) | {"IsDeleted": False} for _ in range(10)
            ]
            for payload in records:
                seen_ids[spec.name].append(payload["Id"])
                payload |= {
                    key.source: self.pick(seen_ids[key.parent])
                    for key in spec.foreign_keys
                    if key.source
                }
            cursors.append(
                [
                    page(
                        0,
                        spec,
                        records,
                        run_id=sync_run["run_id"],
                        fetched_at=sync_run["started_at"],
                    )
                ]
            )
        return cursors

    def export_pages(self) -> list[dict]:
        def build_account() -> dict:
            key = self.pick(self.stored_ids["accounts"])
            payload = {
                "attributes": {"type": "Account", "url": f"/records/{key}"},
                "Id": key,
                "Name": self.pick(_NAMES),
            }
            payload |= {
                "FirstName": self.pick([None, "=A", "{", 'a\n"b"']),
                "LastName": None,
            }
            return payload | (
                {"IsPersonAccount": self.sometimes(0.5)} if self.sometimes(0.8) else {}
            )

        cursors = [
            self.cursor([build_account() for _ in range(8)], dirt=0.4)
            for _ in range(16)
        ]
        return [page | {"fetched_at": _START} for page in self._numbered(cursors)]

    def _numbered(self, cursors: list[list[dict]]) -> list[dict]:
        pages = [
            page | {"cursor_id": index}
            for index, cursor in enumerate(cursors)
            for page in cursor
        ]
        pages = [page | {"page_id": index**3 - 50} for index, page in enumerate(pages)]
        return self.chance.sample(pages, len(pages))
