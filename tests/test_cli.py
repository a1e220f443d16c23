"""Tests for the CLI, covering the pipeline from raw files to marts and the maintenance jobs."""

from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import trip, write_file
from tripstrata.catalog import all_queries, all_statements
from tripstrata.cli import build_parser, main
from tripstrata.commands import COMMANDS
from tripstrata.plans.gold import PAYMENT_TYPE
from tripstrata.schema import SILVER_SCHEMA
from tripstrata.sources.parquet import read_with_schema

STATEMENTS = all_statements()


@pytest.fixture
def run(spark, awkward, tmp_path, monkeypatch):
    """Run a command in the test Spark session, expanding IN to a data directory and OUT to an empty one."""
    monkeypatch.setattr("tripstrata.cli.build_session", lambda *_: spark)
    return lambda command: main(
        [
            arg.replace("IN", awkward).replace("OUT", str(tmp_path))
            for arg in command.split()
        ]
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_requires_path_arguments(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name])
    assert "required" in capsys.readouterr().err


def test_conf_option_requires_key_and_value(capsys):
    job_args = ["gold", "--silver", "in", "--gold", "out"]
    assert build_parser().parse_args(["--conf", "key=a=b", *job_args]).conf == [
        ("key", "a=b")
    ]
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--conf", "key", *job_args])
    assert "expected KEY=VALUE" in capsys.readouterr().err


def test_docs_list_every_command_and_query():
    root = Path(__file__).parents[1]
    readme, query_list = (
        (root / name).read_text(encoding="utf-8")
        for name in ("README.md", "docs/queries.md")
    )
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
    assert [name for name in all_queries() if f"| `{name}` |" not in query_list] == []


def test_query_accepts_parameters_and_writes_result(spark, run, tmp_path):
    run(
        "query gold_reconciliation --data-dir IN --published-at 2000-01-01 --output OUT/result"
    )
    assert {
        row.status for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {"missing"}


def test_daily_run_accepts_record_files_and_reissue(spark, run, awkward, tmp_path):
    source_args = (
        "--records IN/trips.parquet --reissues 2024-02=IN/trips_revised.parquet"
    )
    run(f"daily {source_args} --zones IN/zones.parquet --lake OUT")
    assert_matches_sql(
        PAYMENT_TYPE.read(spark, f"{tmp_path}/gold"),
        STATEMENTS["gold_overwrite_month"],
        awkward,
    )


def test_standalone_jobs_consume_upstream_job_outputs(spark, run, awkward, tmp_path):
    run(
        "land --deliveries IN/deliveries.parquet --records IN/trips.parquet --bronze OUT/bronze"
    )
    run(
        "load-zones --lookup IN/zone_lines.parquet --zones OUT/zones --attributes borough zone service_zone"
    )
    run("silver --bronze OUT/bronze --zones OUT/zones --silver OUT/flat --files 5")
    run("compact --silver OUT/flat --target OUT/silver")
    run("gold --silver OUT/flat/*.parquet --gold OUT/gold")
    run("gold --silver OUT/silver --gold OUT/gold --month 2024-02")
    assert_matches_sql(
        PAYMENT_TYPE.read(spark, f"{tmp_path}/gold"),
        STATEMENTS["bronze_to_gold_run"],
        awkward,
    )

    run("add-zones --updates IN/zone_updates.parquet --zones OUT/zones")
    run("recover --bronze OUT/bronze --zones OUT/zones --silver OUT/silver")
    run("update-zones --updates IN/zone_updates.parquet --dimension OUT/zones")
    run(
        "load-zones --lookup IN/zone_lines.parquet --zones OUT/zones --attributes borough zone service_zone"
    )
    run("restate --zones OUT/zones --silver OUT/silver")
    run(
        "quarantine --bronze OUT/bronze --zones OUT/zones --silver OUT/fresh --quarantine OUT/dropped"
    )
    assert_same_rows(
        *(
            read_with_schema(spark, f"{tmp_path}/{name}", SILVER_SCHEMA)
            for name in ("silver", "fresh")
        )
    )


def test_merge_into_conformed_table_preserves_extra_columns(
    spark, run, awkward, tmp_path
):
    run(
        "conform --layouts IN/trips_revised.parquet IN/trips_legacy.parquet --target OUT/trips"
    )
    old_count = spark.read.parquet(f"{tmp_path}/trips").count()
    write_file(tmp_path / "reissue.parquet", [trip(vendorid=77)])
    run("merge --revised OUT/reissue.parquet --table OUT/trips")
    merged_df = spark.read.parquet(f"{tmp_path}/trips")
    assert (
        merged_df.count(),
        merged_df.filter("source_layout IS NOT NULL").count(),
    ) == (old_count + 1, old_count)


@pytest.mark.parametrize(
    "line, table, rows",
    [
        ("stream-bronze --bronze OUT/a", "a", 3),
        ("stream-silver --zones IN/zones.parquet --silver OUT/a", "a", 3),
        (
            "stream-gold --zones IN/zones.parquet --silver OUT/a --gold OUT/b",
            "b/payment_type",
            1,
        ),
        ("stream-distinct --target OUT/a", "a", 2),
        ("stream-reversals --target OUT/a", "a/pairs", 1),
        ("stream-lanes --deliveries IN/deliveries.parquet --target OUT/a", "a", 3),
        ("stream-demand --zones IN/zones.parquet --target OUT/a", "a", 4),
        ("stream-top-zones --zones IN/zones.parquet --target OUT/a", "a/leaders", 1),
        ("stream-spells --zones IN/zones.parquet --target OUT/a", "a/spells", 1),
    ],
)
def test_streaming_jobs_read_from_landing_directory(
    spark, run, tmp_path, line, table, rows
):
    write_file(
        tmp_path / "landing" / "a.parquet", [trip(), trip(), trip(total_amount=-12.0)]
    )
    run(f"{line} --landing OUT/landing --checkpoint OUT/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/{table}").count() == rows
