"""End-to-end tests for typical CLI workflows."""

import json
import shlex

import pytest
from pyspark.sql.functions import lit

from orderfeed import cli
from orderfeed.cli.options import open_topic
from orderfeed.schema import BY_CATEGORY_AND_DAY
from tests.build import (
    make_changes_df,
    at_minute,
    order,
    records,
    collect_statuses,
    table_rows,
    values,
)


@pytest.fixture
def run(spark, warehouse, capsys):
    """Provide a function that runs a command against the test warehouse and returns its stdout."""

    def run_command(
        command: str, exit_code: int = 0, target_args=f"--warehouse {warehouse.path}"
    ) -> str:
        args = cli.build_parser().parse_args(shlex.split(f"{command} {target_args}"))
        assert cli.execute(spark, args) == exit_code
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def saved(tmp_path_factory):
    def write_parquet(df) -> str:
        path = str(tmp_path_factory.mktemp("input") / "rows")
        df.write.parquet(path)
        return path

    return write_parquet


def test_serve_command_defaults():
    required = ["--warehouse", "w", "--topic", "t", "--checkpoint", "c"]
    serve_args, daily_args = (
        cli.build_parser().parse_args([name, *required])
        for name in ("serve", "serve-daily")
    )
    assert (serve_args.max_records, serve_args.starting_offsets) == (3000, "latest")
    assert (serve_args.fail_on_data_loss, serve_args.seconds, serve_args.catch_up) == (
        True,
        None,
        False,
    )
    assert (serve_args.trigger_seconds, daily_args.trigger_seconds) == (None, 3)


def test_open_topic_selects_backend_by_address(spark, tmp_path):
    def open_from_address(address: str):
        command = f"publish --warehouse w --files f --topic {address} --partitions 3 --kafka acks=1"
        return open_topic(spark, cli.build_parser().parse_args(command.split()))

    assert open_from_address(f"{tmp_path}/new").partitions == 3
    options = open_from_address("kafka://one:9092,two:9092/orders").send_options()
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (options["topic"], options["kafka.acks"]) == ("orders", "1")


def test_table_maintenance_workflow(spark, run, warehouse, saved, tmp_path):
    batch_df = make_changes_df(spark, order("A", "Sent"))
    backlog_df = make_changes_df(spark, order("C"), order("D")).drop("updated_time")
    backlog_df = backlog_df.withColumns(
        {"batch_id": lit(0), "batch_time": lit(at_minute(9))}
    )
    run(
        f"load --parquet {saved(table_rows(spark, *map(order, ['A', 'A', 'B', None])))}"
    )
    run(f"merge --batch-time 2025-03-01T00:05 --parquet {saved(batch_df)}")
    run(f"backfill --parquet {saved(backlog_df)}")
    run("delete --where \"order_id IN ('B')\"")
    run(f"delete --parquet {saved(table_rows(spark, order('C')))}")
    for command in [
        "repair",
        "compact",
        "migrate --layout daily",
        f"export --to {tmp_path}/lines",
    ]:
        run(command)

    orders_df = warehouse.orders.read()
    assert values(orders_df, "order_id", "updated_time") == [
        ("A", at_minute(5)),
        ("D", at_minute(9)),
    ]
    assert warehouse.orders.snapshot().partition_by == BY_CATEGORY_AND_DAY
    assert collect_statuses(spark.read.json(f"{tmp_path}/lines")) == [
        ("A", "Sent"),
        ("D", "Pending"),
    ]


def test_replay_consume_and_track_read_from_archive(
    spark, run, warehouse, saved, tmp_path
):
    archive_path = saved(records(spark, order("A"), order("A", "Shipped")))
    job_args = f"--topic archive:{archive_path} --catch-up --checkpoint {tmp_path}"
    run(
        f"""replay --starting-offsets '{{"0": 1}}' --output replayed {job_args}/replay"""
    )
    run(f"consume --group billing --output consumed {job_args}/group")
    run(f"track status --starting-offsets earliest --output events {job_args}/status")
    assert values(warehouse.table("replayed").read(), "msg_offset") == [1]
    assert values(warehouse.table("group_offsets").read(), "next_offset") == [2]
    assert values(warehouse.table("events").read(), "new_status") == ["Shipped"]


def test_plan_command_prints_or_saves_result(spark, sample_dir, tmp_path, capsys):
    for options in ([], ["--to", str(tmp_path / "result")]):
        args = cli.build_parser().parse_args(
            ["plan", "count_all", "--data", sample_dir, *options]
        )
        assert cli.execute(spark, args) == 0
    [count] = values(spark.read.parquet(str(tmp_path / "result")), "order_count")
    assert f" {count}|" in capsys.readouterr().out
