from contextlib import closing

import pyarrow.parquet as pq
import pytest

from quadlake import cli
from quadlake.plans import catalog
from quadlake.sources.database import sqlite_connection_factory
from quadlake.storage.store import Store
from tests import helpers
from tests.helpers import assert_same_rows, write_inputs, write_rows
from tests.model import get_reference_model


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog().keys() and all(descriptions.values())


def test_query_writes_result(spark, odd_dir, tmp_path):
    cli.main(["query", "lookup_stats", odd_dir, "--output", f"{tmp_path}/stats"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/stats"),
        get_reference_model(odd_dir).lookup_stats(),
    )


@pytest.mark.parametrize("command", ["course", "person", "legacy-person"])
def test_job_with_empty_input_creates_empty_layers(spark, empty_dir, tmp_path, command):
    cli.main([command, empty_dir, str(tmp_path)])
    assert (
        Store(spark, f"{tmp_path}/{command.removeprefix('legacy-')}")
        .read("curated")
        .isEmpty()
    )


def test_compact_preserves_rows_and_prints_obsolete_directories(
    spark, odd_dir, tmp_path, capsys
):
    cli.main(["term", odd_dir, str(tmp_path), "--last", "2026-01-05"])
    cli.main(["term", odd_dir, str(tmp_path)])
    capsys.readouterr()
    cli.main(["compact", f"{tmp_path}/term"])
    assert capsys.readouterr().out.count(f"{tmp_path}/term/runs/") == 2
    assert_same_rows(
        Store(spark, f"{tmp_path}/term").read("runs"),
        get_reference_model(odd_dir).term_load(),
    )


def test_backfills_newly_registered_service(spark, odd_dir, tmp_path):
    history = pq.read_table(f"{odd_dir}/person_history.parquet").to_pylist()
    no_policies_dir = write_inputs(tmp_path / "in", person_history=history)
    lake = tmp_path / "lake"
    write_rows(tmp_path / "inbox" / "none.parquet", "person_lines", [])
    cli.main(["stream", "person", no_policies_dir, str(lake), f"{tmp_path}/inbox"])
    cli.main(["backfill", "person", odd_dir, str(lake)])
    cli.main(["read", f"{lake}/person", "storm_alerts", "--output", f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        get_reference_model(odd_dir).scan_service(),
    )


def test_registered_policy_applies_to_loads_and_database_export(
    spark, tmp_path, monkeypatch
):
    version = {
        "version_id": 1,
        "person_id": "P",
        "person_data": '{"personid":"P","a":1,"b":2}',
    }
    input_dir = write_inputs(tmp_path / "in", person_history=[version])
    lake = f"{tmp_path}/lake"
    with pytest.raises(ValueError, match="reserved_name"):
        cli.main(["register", "person", lake, "full", "/a"])
    cli.main(["register", "person", lake, "library", "/a"])
    cli.main(["person", input_dir, lake])
    connect = sqlite_connection_factory(f"{tmp_path}/campus.sqlite")
    monkeypatch.setattr(helpers, "connect", connect, raising=False)
    cli.main(["export", "person", lake, "tests.helpers:connect"])
    with closing(connect()) as connection:
        views = connection.execute(
            "SELECT service, person_data FROM person_curated"
        ).fetchall()
    assert dict(views) == {"library": '{"a":1}', "full": '{"a":1,"b":2,"personid":"P"}'}
    cli.main(
        [
            "get",
            "person",
            lake,
            "P",
            "Q",
            "--service",
            "library",
            "--output",
            f"{lake}.out",
        ]
    )
    result_df = spark.read.parquet(f"{lake}.out").select(
        "person_id", "layer", "person_data"
    )
    assert_same_rows(result_df, [("P", "curated", '{"a":1}'), ("Q", "missing", None)])
