from pathlib import Path

import pytest

from dishledger import cli
from dishledger.cli import main
from dishledger.queries.catalog import QUERIES
from dishledger.sources.documents import JsonExport
from dishledger.sources.extract import PollOptions
from dishledger.sources.paged import HttpPageFetcher
from dishledger.sources.relational import JdbcDatabase
from tests.builders import at
from tests.comparison import assert_matches_brute_force


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_query_writes_full_result(spark, awkward_dir, sources_in, tmp_path):
    output_dir = str(tmp_path / "shifts")
    main(
        ["query", "courier_shifts", "--landing", awkward_dir, "--output", output_dir],
        spark,
    )
    assert_matches_brute_force(
        "courier_shifts", spark.read.parquet(output_dir), sources_in(awkward_dir)
    )


def test_maintenance_commands_require_warehouse_and_preserve_totals(
    spark, awkward_dir, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["status", *warehouse_args], spark)

    main(
        [
            "load",
            "--landing",
            awkward_dir,
            *warehouse_args,
            "--buckets",
            "3",
            "--jobs",
            "dim_couriers",
        ],
        spark,
    )
    summary = capsys.readouterr().out
    assert "dim_couriers|        8" in summary
    for command in (
        ["replay", *warehouse_args, "--jobs", "dim_couriers"],
        ["status", *warehouse_args],
    ):
        main(command, spark)
        assert capsys.readouterr().out == summary


def test_extract_polls_configured_sources_in_utc(spark, tmp_path, monkeypatch):
    # These are dummy endpoints; the test never connects to them.
    config_path = tmp_path / "sources.toml"
    config_path.write_text("""
        loyalty = {url = "jdbc:example:loyalty", connections = 2}
        documents = {root = "exports"}
        courier_service = {base_url = "https://couriers.invalid"}
        """)
    calls = []
    monkeypatch.setattr(
        cli,
        "extract_sources",
        lambda _, *args, **kwargs: calls.append([*args, *kwargs.values()]),
    )
    time_args = ["--as-of", "2024-04-01T03:00+03:00", "--document-days", "all"]
    main(
        ["extract", "--landing", "landing", "--sources", str(config_path), *time_args],
        spark,
    )
    sources = [
        JdbcDatabase("jdbc:example:loyalty", connections=2),
        JsonExport("exports"),
    ]
    assert calls == [
        [
            "landing",
            at("2024-04-01"),
            *sources,
            HttpPageFetcher("https://couriers.invalid"),
            PollOptions(None, 7),
        ]
    ]
