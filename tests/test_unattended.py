"""Tests for error handling and status reporting in unattended streaming jobs."""

import json
from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest

from chainsieve import schemas
from chainsieve.cli import main
from chainsieve.jobs.feature_run import RunSettings
from chainsieve.ml.mllib import RandomForest
from chainsieve.ml.store import ModelStore
from chainsieve.sources import files
from chainsieve.sources.tables import read_table, stream_parquet
from chainsieve.sources.workspace import CHECKPOINT_SETTING
from chainsieve.streaming.chain_monitor import start_chain_monitor
from chainsieve.streaming.feature_refresh import run_feature_refresh_loop
from chainsieve.streaming.health import get_stream_health, watching
from chainsieve.streaming.retraining import (
    RetrainingConfig,
    run_retraining_loop,
    read_retraining_log,
)
from chainsieve.streaming.runner import UNTIL_CAUGHT_UP, start_foreach_batch
from tests.support import GWEI, block, collect_rows, transaction, values, write_files


@pytest.fixture
def land(tmp_path):
    return lambda *blocks: write_files(tmp_path / "landing", schemas.BLOCK, blocks)


@pytest.fixture
def blocks(spark, tmp_path):
    return stream_parquet(spark, f"{tmp_path}/landing", schemas.BLOCK)


def test_feature_refresh_logs_callback_error_and_continues(
    blocks, land, output, caplog
):
    stop_event, statuses = Event(), []

    def on_refresh(manifest: dict) -> None:
        statuses.append(manifest["status"])
        if len(statuses) == 1:
            land(block(1, [transaction()]))
            raise ConnectionError("the chat service is down")
        stop_event.set()

    run_feature_refresh_loop(blocks, output, 0, on_refresh=on_refresh, stop=stop_event)
    assert statuses == ["no_data", "success"]
    assert "the job carries on: the chat service is down" in caplog.text


def test_stream_health_reports_progress_for_monitored_stream_only(
    spark, blocks, land, output
):
    land(block(1, [transaction(1)]), block(2))
    with watching(spark, output, report_seconds=0):
        start_foreach_batch(
            blocks, lambda *_: None, f"{output}-other", UNTIL_CAUGHT_UP
        ).awaitTermination()
        query = start_chain_monitor(blocks, output, 0)
        query.processAllAvailable()
        assert values(get_stream_health(spark, output), "status") == ["running"]
        assert values(get_stream_health(spark, output, silent_seconds=0), "status") == [
            "silent"
        ]
        land(block(3, [transaction(3)]))
        query.processAllAvailable()
        query.stop()
    (run,) = get_stream_health(spark, output).collect()
    assert (run.status, run.error, run.batches, run.last_batch_id, run.input_rows) == (
        "stopped",
        None,
        2,
        1,
        3,
    )
    assert (
        0
        < run.slowest_batch_seconds
        < run.busy_seconds
        < (run.reported_at - run.started_at).total_seconds()
    )


def test_failed_stream_is_reported_until_restarted(spark, blocks, land, output, caplog):
    land(block(1, [transaction()]))
    on_failure = Mock(side_effect=OSError("the pager is broken too"))
    with pytest.raises(Exception, match="ZeroDivisionError"), watching(
        spark, output, on_failure
    ):
        start_chain_monitor(
            blocks, output, UNTIL_CAUGHT_UP, lambda _: 1 / 0
        ).awaitTermination()
    assert on_failure.call_args.args[0]["error"].endswith(
        "ZeroDivisionError: division by zero"
    )
    assert "has died" in caplog.text and "the pager is broken too" in caplog.text
    with pytest.raises(SystemExit, match="1"):
        main(["health", output])

    with watching(spark, output, on_failure):
        start_chain_monitor(blocks, output, UNTIL_CAUGHT_UP).awaitTermination()
    runs_df = get_stream_health(spark, output).orderBy("started_at")
    assert collect_rows(runs_df.select("status", "batches")) == [
        ("failed", 0),
        ("stopped", 1),
    ]
    assert on_failure.call_count == 1
    main(["health", output])


def test_failure_callback_runs_even_if_report_write_fails(
    spark, blocks, land, output, monkeypatch
):
    land(block(1))
    monkeypatch.setattr(files, "write_text", Mock(side_effect=OSError("disk full")))
    with pytest.raises(Exception, match="ZeroDivisionError"), watching(
        spark, output, on_failure := Mock()
    ):
        start_foreach_batch(
            blocks, lambda *_: 1 / 0, output, UNTIL_CAUGHT_UP
        ).awaitTermination()
    assert on_failure.call_args.args[0]["status"] == "failed"


def test_retraining_publishes_each_version_and_continues_after_error(
    spark, blocks, land, output, awkward_dir, caplog
):
    store = ModelStore(spark, f"{output}/store")
    stop_event = Event()
    reports = []
    store.register(read_table(spark, awkward_dir, "model_registry"))
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    risky_txs = [
        transaction(100 + number, eth=900, gas_price=900 * GWEI, input="0xff")
        for number in range(10)
    ]

    def on_report(report: dict) -> None:
        reports.append(report)
        land(block(1, [*map(transaction, range(70)), *risky_txs]))
        if len(reports) == 4:
            stop_event.set()

    check = Mock(
        side_effect=[None, None, ValueError("the features have drifted"), None]
    )
    config = RetrainingConfig(store, RandomForest(trees=3), min_auc=0.9, check=check)
    run_retraining_loop(
        blocks, output, config, 0, RunSettings(test_share=0.5), on_report, stop_event
    )

    first_version = reports[1]["model_version"]
    second_version = reports[3]["model_version"]
    assert collect_rows(read_retraining_log(spark, output).drop("run_id")) == [
        (1, "no_data", 0, 0, 0, "v2", "v2", None, None),
        (2, "trained", 40, 40, 10, "v2", first_version, 1.0, None),
        (
            3,
            "callback_error",
            40,
            40,
            10,
            first_version,
            first_version,
            None,
            "the features have drifted",
        ),
        (4, "trained", 40, 40, 10, first_version, second_version, 1.0, None),
    ]
    assert "the features have drifted" in caplog.text
    version_changes_df = (
        store.trail.read().orderBy("event_time").select("old_version", "model_version")
    )
    assert collect_rows(version_changes_df) == [
        ("v2", first_version),
        (first_version, second_version),
    ]
    assert (store.registry().count(), store.active_version()) == (5, second_version)
    assert (
        store.load(first_version).train_samples,
        set(store.load(first_version).metrics),
    ) == (40, {"train", "test"})
    assert set(checkpoint_dir.glob("*/*")) <= existing_checkpoints


def test_model_with_undefined_auc_is_not_published(
    spark, land, tmp_path, output, capsys
):
    land(block(1, [transaction(number) for number in range(5)]))
    main(["retrain", f"{tmp_path}/landing", output, "--min-auc", "0.9", "--once"])
    report = json.loads(capsys.readouterr().out)
    assert (report["status"], report["model_version"], report["auc"]) == (
        "rejected",
        "none",
        None,
    )
    assert not Path(output, "store").exists()
    with pytest.raises(ValueError, match="Unknown algorithm"):
        main(["retrain", f"{tmp_path}/landing", output, "--algorithm", "guessing"])
