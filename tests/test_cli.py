"""End-to-end tests for the command-line interface."""

import uuid

import pytest

from orderloom.cli import JOBS, main
from orderloom.sources.dataset import Dataset
from orderloom.sources.feed import write_exports
from tests.datasets import export


def test_withdraw_export_and_replay_quarantine(spark, dataset_of, tmp_path, capsys):
    exports_dir = str(tmp_path / "exports")
    root = str(tmp_path / "tables")
    feed = export("right", {"order_id": 1}) + export(
        "wrong", {"order_id": 1, "address_text": "made up"}
    )
    write_exports(dataset_of(order_feed=feed).raw_feed, exports_dir)
    for command in (
        ["create", root],
        ["replicate", exports_dir, root],
        ["withdraw", exports_dir, root, "wrong"],
    ):
        assert main(command) == 0
    assert Dataset(spark, root).read("orders").isEmpty()
    assert main(["replay", root]) == 0
    assert "orders       1 placeholders" in capsys.readouterr().out


def test_failed_strict_run_returns_nonzero_exit_code(spark, odd_dir, tmp_path, capsys):
    write_exports(Dataset(spark, odd_dir).raw_feed, str(tmp_path / "exports"))
    assert (
        main(
            [
                "replicate",
                "--strict",
                str(tmp_path / "exports"),
                str(tmp_path / "tables"),
            ]
        )
        == 1
    )
    assert "failed null_key" in capsys.readouterr().out


def test_tables_round_trip_through_new_database(spark, dataset_of, tmp_path, capsys):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    assert (
        main(
            [
                "sync-database",
                dataset_of(stored_categories=[(7, "fruit")]).warehouse().root,
                url,
            ]
        )
        == 0
    )
    assert "categories   1 rows sent" in capsys.readouterr().out
    assert main(["adopt", url, str(tmp_path)]) == 0
    assert Dataset(spark, str(tmp_path)).read("categories").collect() == [(7, "fruit")]


def test_run_passes_options_to_job(spark, dataset_of, tmp_path):
    folder = dataset_of(stored_users=[(1, "A")]).folder
    assert (
        main(
            [
                "run",
                "user_phone_history",
                folder,
                "--set",
                f"target={tmp_path / 'history'}",
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "history")).collect() == [
        (1, 1, "A", None, None)
    ]


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
