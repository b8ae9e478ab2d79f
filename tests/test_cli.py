"""End-to-end CLI tests using a mock API transport and a dummy token."""

from urllib.parse import unquote_plus

import pytest

from estatemirror import cli
from estatemirror.model.entities import ACCOUNTS, LINKS, OBJEKTS, SYNCED_TABLES, UNITS
from estatemirror.plans.ingest.exports import ACCOUNT_EXPORT, get_export_path
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.http_cursor import ApiClient
from estatemirror.storage.database import embedded_database
from estatemirror.storage.replica import Replica
from estatemirror.storage.store import TableStore
from estatemirror.streaming.replica_feed import ReplicaUpsertStream
from tests.support.builders import page, record, run, to_json, write_table
from tests.support.compare import assert_same_rows


@pytest.fixture
def serve(monkeypatch):
    def mock_api(*records):
        object_types = {rec["attributes"]["type"] for rec in records}
        bodies = {
            object_type: to_json(
                {
                    "records": [
                        r for r in records if r["attributes"]["type"] == object_type
                    ]
                }
            )
            for object_type in object_types
        }

        def transport(url, headers, timeout):
            return 200, bodies.get(
                unquote_plus(url).split(" FROM ")[1].split()[0], "{}"
            )

        api = ApiClient("https://crm.invalid/query", "made-up", transport=transport)
        monkeypatch.setattr(cli, "configured_api", lambda *_: api)

    return mock_api


def test_syncs_from_empty_directory_to_database(spark, serve, tmp_path):
    data_dir = str(tmp_path / "data")
    with embedded_database(spark) as database:

        def run_cli(*args):
            common_args = [
                "--data",
                data_dir,
                "--slices",
                "1",
                "--database",
                database.url,
                "--now",
                "2025-03-02T03:00+01:00",
            ]
            return cli.main([*common_args, *args], spark)

        serve(
            record(ACCOUNTS, "a1"),
            record(OBJEKTS, "b1", eigentumer__c="a1"),
            record(UNITS, "u1", objekt__c="b1"),
        )
        assert run_cli() == 0

        stale_record = record(
            UNITS,
            "u2",
            objekt__c="b1",
            last_modified_date="2025-03-01T20:00:00.000+0000",
        )
        serve(
            record(UNITS, "u1", name="renamed", objekt__c="moved"),
            stale_record,
            record(LINKS, "l1", unit__c="u1"),
        )
        assert run_cli("incremental", "6") == 0
        assert run_cli("extract") == 0
        for units_df in (Dataset(spark, data_dir)["units"], database.read(UNITS)):
            assert_same_rows(
                units_df.select("id", "name", "objekt__c"), [("u1", "renamed", "b1")]
            )
        assert database.read(LINKS).count() == 1

        assert (
            run_cli("run", "units_with_building", "--save", str(tmp_path / "report"))
            == 0
        )
        assert spark.read.parquet(str(tmp_path / "report")).first()[:2] == (
            "u1",
            "renamed",
        )


def test_failed_batch_exits_nonzero_and_resume_loads_next_run(spark, tables):
    pages = [
        page(1, ACCOUNTS, http_status=500),
        page(2, ACCOUNTS, [record(ACCOUNTS, "a1")], run_id=2),
    ]
    data_dir = tables(sync_runs=[run(1), run(2)], api_pages=pages)
    assert cli.main(["--data", data_dir, "--run-id", "1", "full"], spark) == 1
    assert cli.main(["--data", data_dir, "resume"], spark) == 0
    assert cli.main(["--data", data_dir, "compact"], spark) == 0
    assert_same_rows(
        TableStore(spark, data_dir).read("accounts").select("id"), [("a1",)]
    )


def test_skipped_run_is_logged_and_loaded_before_next_fetch(
    spark, tables, serve, caplog
):
    pages = [
        page(run_id, ACCOUNTS, [record(ACCOUNTS, f"a{run_id}")], run_id=run_id)
        for run_id in (1, 2)
    ]
    data_dir = tables(sync_runs=[run(1), run(2)], api_pages=pages)
    assert cli.main(["--data", data_dir, "--run-id", "2", "full"], spark) == 0
    assert "Run 1 has landed but is not finished" in caplog.text
    serve(record(ACCOUNTS, "a3", parent_id="a1"))
    assert cli.main(["--data", data_dir, "--slices", "1"], spark) == 0
    assert_same_rows(
        Dataset(spark, data_dir)["accounts"].select("id"), [("a1",), ("a2",), ("a3",)]
    )


@pytest.mark.parametrize("flags", [[], ["--json"]])
def test_stream(spark, tmp_path, flags):
    input_dir = tmp_path / "inbox"
    landed_page = page(1, UNITS, [record(UNITS, "u1")])
    path = input_dir / ("1/Hausunit__c/page-0.json" if flags else "0.parquet")
    path.parent.mkdir(parents=True)
    (
        path.write_text(landed_page["body"])
        if flags
        else write_table(path, "api_pages", [landed_page])
    )
    assert (
        cli.main(
            ["--data", str(tmp_path / "data"), "stream", str(input_dir), *flags], spark
        )
        == 0
    )
    assert Dataset(spark, tmp_path / "data")["units"].first().id == "u1"


def test_stream_fails_and_quarantines_pages_while_files_are_empty_or_missing(
    spark, tmp_path, caplog
):
    cursor_dir = tmp_path / "inbox/1/Hausunit__c"
    data_dir = str(tmp_path / "data")
    cursor_dir.mkdir(parents=True)
    for page_no, body in {
        0: page(1, UNITS, [record(UNITS, "u1")])["body"],
        1: "",
        3: "{}",
    }.items():
        (cursor_dir / f"page-{page_no}.json").write_text(body)
    assert (
        cli.main(
            ["--data", data_dir, "stream", str(tmp_path / "inbox"), "--json"], spark
        )
        == 1
    )
    assert "absent: 2, first run 1, Hausunit__c, page 1" in caplog.text
    assert Dataset(spark, data_dir)["units"].first().id == "u1"

    (cursor_dir / "page-2.json").write_text("{}")
    reopened_stream = ReplicaUpsertStream(Replica(spark, data_dir, SYNCED_TABLES))
    assert_same_rows(
        reopened_stream.set_aside().select("table_name", "state"),
        [("units", "bad_page")],
    )


def test_export(spark, serve, tmp_path):
    account = {
        "attributes": {"type": "Account"},
        "Id": "a1",
        "Name": "Bau KG",
        "FirstName": None,
        "LastName": None,
    }
    account["IsPersonAccount"] = False
    serve(account)
    assert cli.main(["--data", str(tmp_path), "--slices", "1", "export"], spark) == 0
    exported_df = spark.read.text(
        get_export_path(TableStore(spark, tmp_path), ACCOUNT_EXPORT)
    )
    assert_same_rows(exported_df, [(to_json(account),)])


def test_jobs_command_lists_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    assert "The number of rows in each synced table." in capsys.readouterr().out


def test_deferred_foreign_keys_allow_child_before_parent_but_reject_unknown_parent(
    spark, tables
):
    pages = [
        page(
            1,
            ACCOUNTS,
            [record(ACCOUNTS, "child", parent_id="parent"), record(ACCOUNTS, "parent")],
        ),
        page(2, ACCOUNTS, [record(ACCOUNTS, "early", parent_id="late")], run_id=2),
        page(3, ACCOUNTS, [record(ACCOUNTS, "late")], run_id=3),
    ]
    data_dir = tables(sync_runs=[run(1), run(2), run(3)], api_pages=pages)
    assert cli.main(["--data", data_dir, "--defer-keys", "resume"], spark) == 1
    assert_same_rows(
        Dataset(spark, data_dir)["accounts"].select("id"),
        [("child",), ("parent",), ("late",)],
    )


def test_missing_setting_is_named_in_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["--data", str(tmp_path)], spark)
    assert "ESTATEMIRROR_API_TOKEN" in capsys.readouterr().err
