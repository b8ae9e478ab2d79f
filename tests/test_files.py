"""Tests for ingesting pages from JSON files and exporting records to JSON files."""

from pathlib import Path

import pytest

from estatemirror.errors import UsageError
from estatemirror.model.entities import ACCOUNTS, UNITS
from estatemirror.plans.ingest.exports import (
    ACCOUNT_EXPORT,
    account_json_export,
    get_export_path,
    json_export,
)
from estatemirror.plans.ingest.paging import (
    api_paged_scan,
    page_records_scan,
    paging_audit,
)
from estatemirror.plans.loads.runs import sync_run_ledger
from estatemirror.sources.dataset import SCHEMAS, Dataset
from estatemirror.storage.store import TableStore
from tests.support.builders import JsonNumber, page, record, run, to_json
from tests.support.compare import assert_same_rows

NEXT_PAGE_ENVELOPE = {"done": False, "nextRecordsUrl": "/next"}


def write_pages(data_dir, files: dict[str, dict | None]) -> None:
    for name, body in files.items():
        path = Path(data_dir, "api_pages", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "" if body is None else to_json(body, gap="\n"), encoding="utf-8"
        )


def read_exported_text(store: TableStore, name: str) -> str:
    files = Path(get_export_path(store, name).removeprefix("file:")).glob("part-*")
    return "".join(path.read_text(encoding="utf-8") for path in files)


def test_json_directory_is_read_as_landed_pages(spark, tmp_path):
    files = {
        "run-7/Account/page-0000.json": NEXT_PAGE_ENVELOPE
        | {"records": [{"Id": "a1"}, {"Id": "a2"}]},
        "run-7/Account/page-0001.json": {"records": [{"Id": "a3"}]},
        "run-7/Contact/page-0000.json": {"records": [{"Id": "ignored"}]},
        "8/Hausunit__c/page-0.json": {"records": [{"Id": "ü1"}]},
    }
    write_pages(tmp_path, files)
    assert_same_rows(
        page_records_scan(spark, tmp_path).select("run_id", "table_name", "seq", "id"),
        [
            (7, "accounts", 0, "a1"),
            (7, "accounts", 1, "a2"),
            (7, "accounts", 2, "a3"),
            (8, "units", 0, "ü1"),
        ],
    )
    assert_same_rows(
        paging_audit(spark, tmp_path).select("ending", "records_read"),
        [("done", 3), ("done", 1)],
    )


def test_dated_directories_map_to_distinct_ordered_runs(spark, tmp_path):
    run_id_by_dir = {
        "2025-03-01": 20250301,
        "20250302": 20250302,
        "2025-04-01": 20250401,
        "2025-04-01 02.30": 202504010230,
    }
    write_pages(
        tmp_path,
        {
            f"{name}/Account/page-0.json": {"records": [{"Id": name}]}
            for name in run_id_by_dir
        },
    )
    rows = page_records_scan(spark, tmp_path).orderBy("page_id").collect()
    assert [(row.id, row.run_id) for row in rows] == list(run_id_by_dir.items())
    assert len({row.page_id for row in rows}) == len(run_id_by_dir)


@pytest.mark.parametrize(
    "names",
    [
        ("2025-1-11/0", "2025-11-1/1"),
        ("7/1", "7/01"),
        ("latest/0",),
        ("99999999999/0",),
    ],
)
def test_paths_with_ambiguous_or_invalid_ids_are_rejected(spark, tmp_path, names):
    write_pages(
        tmp_path, {name.replace("/", "/Account/page-") + ".json": {} for name in names}
    )
    with pytest.raises(UsageError):
        Dataset(spark, tmp_path)["api_pages"]


def test_empty_or_missing_page_file_fails_batch(spark, tables):
    last_page = {"records": [record(ACCOUNTS, "a1")]}
    cursors = [
        {0: NEXT_PAGE_ENVELOPE, 1: None, 2: last_page},
        {0: NEXT_PAGE_ENVELOPE | last_page},
        {0: None},
        {0: {}, 2: last_page},
        {0: NEXT_PAGE_ENVELOPE, 1: last_page},
    ]
    data_dir = tables(sync_runs=[run(run_id) for run_id in range(len(cursors))])
    for run_id, cursor in enumerate(cursors):
        write_pages(
            data_dir,
            {
                f"{run_id}/Account/page-{page_no}.json": body
                for page_no, body in cursor.items()
            },
        )
    ledger_df = (
        sync_run_ledger(spark, data_dir)
        .where("table_name = 'accounts'")
        .orderBy("run_id")
    )
    assert [row.status for row in ledger_df.collect()] == ["failed"] * 4 + ["committed"]


def test_page_files_stay_visible_after_appending_fetched_pages(spark, tmp_path):
    write_pages(tmp_path, {"1/Account/page-0.json": {}})
    fetched_df = spark.createDataFrame(
        [page(5, ACCOUNTS, run_id=2)], SCHEMAS["api_pages"]
    )
    Dataset(spark, tmp_path).append({"api_pages": fetched_df})
    assert_same_rows(
        Dataset(spark, tmp_path)["api_pages"].select("run_id"), [(1,), (2,)]
    )


def test_json_export_writes_records_verbatim(spark, tables, tmp_path):
    records = [
        {
            "attributes": {"type": "x"},
            "Id": "ü",
            "Area": JsonNumber("12.50"),
            "Note": None,
        },
        {"=a": ["=1", True]},
    ]
    json_export(spark, tables(api_pages=[page(1, UNITS, records)]), output_dir=tmp_path)
    assert read_exported_text(
        TableStore(spark, tmp_path), "units_records"
    ).splitlines() == list(map(to_json, records))


def test_export_preserves_nulls_and_unicode_and_overwrites_previous_output(
    spark, tables, tmp_path, caplog
):
    caplog.set_level("INFO", "estatemirror")
    account_json_export(
        spark,
        tables(export_pages=[page(1, ACCOUNTS, [{"Id": "earlier"}])]),
        output_dir=tmp_path,
    )
    account = {
        "attributes": {"type": "Account", "url": "/a1"},
        "Id": "a1",
        "Name": "Müller 😀",
        "FirstName": None,
    }
    account |= {"LastName": None, "IsPersonAccount": False}
    body = to_json(
        {"done": True, "nextRecordsUrl": "/next", "records": [account]}, ascii_only=True
    )
    pages = [
        page(1, ACCOUNTS, body=body),
        page(2, ACCOUNTS, cursor_id=1, page_no=1, http_status=500),
    ]
    account_json_export(spark, tables(export_pages=pages), output_dir=tmp_path)

    store = TableStore(spark, tmp_path)
    assert read_exported_text(store, ACCOUNT_EXPORT) == to_json(account) + "\n"
    assert_same_rows(store.read("cursor_problems"), [(1, 1, 2, "bad_page")])
    assert "Exported 1 records" in caplog.text


def test_scan_reports_failed_and_incomplete_cursors(spark, tables, tmp_path, caplog):
    pages = [
        page(1, UNITS, [{"Id": "lost"}], envelope=NEXT_PAGE_ENVELOPE),
        page(2, UNITS, [{"Id": "kept"}], envelope={"done": False}),
    ]
    assert_same_rows(
        api_paged_scan(spark, tables(api_pages=pages), output_dir=tmp_path).select(
            "id"
        ),
        [("kept",)],
    )
    problems_df = (
        TableStore(spark, tmp_path)
        .read("cursor_problems")
        .select("cursor_id", "ending")
    )
    assert_same_rows(problems_df, [(1, "missing_page"), (2, "no_link")])
    assert "no_link" in caplog.text
