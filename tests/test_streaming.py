"""Compare each streaming query with its batch equivalent across multiple micro-batches, restarts and replays."""

import json
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from threading import Event
from unittest.mock import Mock

import pytest

from chainsieve import schemas
from chainsieve.jobs import feature_run
from chainsieve.jobs.feature_run import RunSettings
from chainsieve.jobs.scoring import score_requests, scoring_audit_trail
from chainsieve.ml.mllib import RandomForest
from chainsieve.ml.model import fit_prepared
from chainsieve.ml.preparation import build_training_set
from chainsieve.ml.store import ModelStore
from chainsieve.ml.training import with_known_labels
from chainsieve.operators.profiles import build_history
from chainsieve.plans import features_sql, quality_sql, streams, streams_sql
from chainsieve.session import create_small_df
from chainsieve.sources.chain_tables import (
    BLOCKS_PER_PARTITION,
    quarantine_table,
    transaction_table,
)
from chainsieve.sources.tables import TABLES, read_table, stream_parquet
from chainsieve.sources.workspace import CHECKPOINT_SETTING
from chainsieve.streaming import request_scoring
from chainsieve.streaming.address_profiles import (
    address_profile_table,
    start_address_profiles,
)
from chainsieve.streaming.chain_monitor import start_chain_monitor
from chainsieve.streaming.feature_refresh import (
    read_current_snapshot,
    run_feature_refresh_loop,
    read_run_log,
)
from chainsieve.streaming.fraud_rate import fraud_rate_table, start_fraud_rate
from chainsieve.streaming.message_scoring import (
    scored_message_table,
    start_message_scoring,
)
from chainsieve.streaming.network_windows import (
    network_window_table,
    start_network_windows,
)
from chainsieve.streaming.runner import UNTIL_CAUGHT_UP
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    block,
    request,
    collect_rows,
    run_sql,
    transaction,
    tx_hash,
    write_files,
)

ROWS = make_edge_case_tables()


@pytest.fixture
def feed(spark, tmp_path, output) -> Callable:
    """Return a helper that writes input batches and restarts the stream after each one.

    Each file is dated a year before the previous one. The first batch is replayed to simulate a crash before commit.
    """

    def run_batches(
        start_query: Callable, table_name: str, batches: Sequence[Sequence[dict]] = ()
    ) -> None:
        landing_dir = tmp_path / "landing"

        def process_available() -> None:
            stream_df = stream_parquet(spark, str(landing_dir), TABLES[table_name])
            start_query(
                stream_df, output=output, interval_seconds=UNTIL_CAUGHT_UP
            ).awaitTermination()

        for batch_index, rows in enumerate(
            batches or (ROWS[table_name][1::2], ROWS[table_name][::2])
        ):
            write_files(
                landing_dir, TABLES[table_name], rows, days_old=365 * batch_index
            )
            process_available()
            if batch_index == 0:
                for commit in (Path(output) / "checkpoint" / "commits").iterdir():
                    commit.unlink()
                process_available()

    return run_batches


@pytest.fixture(scope="module")
def two_models(spark, awkward_dir):
    training_set = build_training_set(
        with_known_labels(read_table(spark, awkward_dir, "feature_exports"))
    )
    return [
        fit_prepared(training_set, RandomForest(trees=3, max_depth=depth))
        for depth in (2, 3)
    ]


def test_chain_monitor_emits_each_transaction_once(spark, feed, output, awkward_dir):
    emitted_rows, blocks = [], ROWS["chain_blocks"]
    start_query = partial(
        start_chain_monitor,
        on_transactions=lambda new_df: emitted_rows.extend(collect_rows(new_df)),
    )
    feed(start_query, "chain_blocks", [blocks[60:], blocks[:90]])
    expected = run_sql(streams_sql.MONITOR_TRANSACTIONS, awkward_dir)
    assert_same_rows(
        transaction_table(spark, output).read().drop("block_bucket"), expected
    )
    assert_same_rows(emitted_rows, expected)
    quarantined_df = quarantine_table(spark, output).read().drop("block_bucket")
    assert_same_rows(
        quarantined_df, run_sql(quality_sql.QUARANTINE_INVALID, awkward_dir)
    )


def test_callback_failure_does_not_lose_transactions(spark, tmp_path, output):
    write_files(tmp_path / "landing", schemas.BLOCK, [block(1, [transaction()])])
    blocks_df = stream_parquet(spark, f"{tmp_path}/landing", schemas.BLOCK)
    emitted_rows = []
    start_query = partial(start_chain_monitor, blocks_df, output, UNTIL_CAUGHT_UP)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        start_query(lambda _: 1 / 0).awaitTermination()
    start_query(
        lambda new_df: emitted_rows.extend(collect_rows(new_df))
    ).awaitTermination()
    assert len(emitted_rows) == transaction_table(spark, output).read().count() == 1


def test_refresh_includes_late_blocks_and_retains_older_blocks_for_longer_lookback(
    spark, tmp_path, output
):
    boundary = BLOCKS_PER_PARTITION
    manifests = []
    landing_dir = tmp_path / "landing"

    def run_refresh(*new_blocks: dict, hours_back: int = 1) -> None:
        write_files(
            landing_dir,
            schemas.BLOCK,
            *filter(None, [new_blocks]),
            days_old=365 * len(manifests),
        )
        blocks_df = stream_parquet(spark, str(landing_dir), schemas.BLOCK)
        run_feature_refresh_loop(
            blocks_df,
            output,
            UNTIL_CAUGHT_UP,
            RunSettings(hours_back),
            manifests.append,
        )

    assert read_current_snapshot(spark, output).isEmpty()
    run_refresh(
        block(boundary - 600, [transaction(1, eth=50)]),
        block(boundary - 200, [transaction(2)]),
    )
    # Delete the checkpoint commit to force a replay of the first batch.
    for commit in (Path(output) / "checkpoint" / "commits").iterdir():
        commit.unlink()
    run_refresh(block(boundary + 100, [transaction(3)]))
    run_refresh(
        block(boundary - 201, [transaction(4)]),
        block(boundary - 1, [transaction(5)]),
        block(boundary - 200, [transaction(2)]),
    )
    snapshot_df = read_current_snapshot(spark, output).select(
        "transaction_hash", "sender_total_sent"
    )
    assert_same_rows(snapshot_df, [(tx_hash(tx_id), 3) for tx_id in (2, 3, 5)])
    run_refresh(hours_back=24)
    assert [(run["status"], run["total_transactions"]) for run in manifests] == [
        ("success", n) for n in (1, 2, 3, 5)
    ]


def test_refresh_loop_logs_statuses_recovers_from_failure_and_cleans_up(
    spark, tmp_path, output, monkeypatch
):
    landing_dir = tmp_path / "landing"
    stop_event = Event()
    statuses = []
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.glob("*/*"))

    def on_refresh(manifest: dict) -> None:
        statuses.append(manifest["status"])
        monkeypatch.undo()
        if len(statuses) == 1:
            write_files(
                landing_dir,
                schemas.BLOCK,
                [block(1, [transaction(1), transaction(2, eth=2)])],
            )
            monkeypatch.setattr(
                feature_run, "write_csv", Mock(side_effect=OSError("disk full"))
            )
        if len(statuses) == 3:
            stop_event.set()

    landing_dir.mkdir()
    run_feature_refresh_loop(
        stream_parquet(spark, str(landing_dir), schemas.BLOCK),
        output,
        0,
        on_refresh=on_refresh,
        stop=stop_event,
    )
    assert statuses == ["no_data", "error", "success"]
    assert collect_rows(read_run_log(spark, output).drop("processing_duration")) == [
        (1, "no_data", 0, None, None, None, None, None, None),
        (2, "error", None, None, None, None, None, "disk full", None),
        (3, "success", 2, 2, 1, 1, 23, None, 3),
    ]
    assert set(checkpoint_dir.glob("*/*")) <= existing_paths


def test_redelivered_message_is_scored_once(spark, feed, output, awkward_dir):
    messages = ROWS["tx_messages"]
    feed(start_message_scoring, "tx_messages", [messages[100:], messages[:150]])
    scored_df = (
        scored_message_table(spark, output).read().drop("received_at", "received_date")
    )
    assert_same_rows(
        scored_df, run_sql(streams_sql.STREAM_TRANSACTION_SCORING, awkward_dir)
    )


def test_message_scoring_uses_transaction_history(spark, feed, output):
    history = build_history(
        create_small_df(spark, [transaction(eth=2)] * 3, schemas.TRANSACTION)
    )
    payloads = [json.dumps(transaction()), json.dumps(transaction(sender="c")), None]
    messages = [
        ROWS["tx_messages"][0] | {"message_id": i, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    feed(partial(start_message_scoring, history=history), "tx_messages", [messages])
    scored_df = (
        scored_message_table(spark, output)
        .read()
        .select("message_id", "sender_total_sent", "risk_score")
    )
    assert_same_rows(scored_df, [(0, 6, 0), (1, 0, 0.15), (2, None, None)])


@pytest.mark.parametrize(
    ("start", "source", "table", "sql"),
    [
        (
            start_address_profiles,
            "chain_transactions",
            address_profile_table,
            features_sql.ADDRESS_PROFILE,
        ),
        (
            start_network_windows,
            "chain_transactions",
            network_window_table,
            streams_sql.STREAM_NETWORK_WINDOWS,
        ),
        (
            start_fraud_rate,
            "prediction_log",
            fraud_rate_table,
            streams_sql.STREAM_FRAUD_RATE,
        ),
    ],
    ids=["address_profiles", "network_windows", "fraud_rate"],
)
def test_stateful_stream_matches_batch_result(
    spark, feed, output, awkward_dir, start, source, table, sql
):
    original_conf = spark.conf.getAll
    feed(start, source)
    assert_same_rows(table(spark, output).read(), run_sql(sql, awkward_dir))
    assert spark.conf.getAll == original_conf


def test_streamed_requests_are_scored_once_and_match_batch(
    spark, feed, tmp_path, output, awkward_dir, two_models
):
    model_path = f"{tmp_path}/model"
    requests_df = read_table(spark, awkward_dir, "scoring_requests")
    with pytest.raises(FileNotFoundError, match="no saved model"):
        request_scoring.start_request_scoring(requests_df, model_path, output)
    two_models[0].save(spark, model_path)
    feed(
        partial(request_scoring.start_request_scoring, model_path=model_path),
        "scoring_requests",
    )

    batch = score_requests(requests_df, model_path, f"{tmp_path}/batch")
    columns = [
        "request_id",
        "input_data",
        "risk_score",
        "prediction",
        "confidence",
        "model_version",
    ]
    events_df = scoring_audit_trail(spark, output).read()
    assert_same_rows(
        events_df.select(*columns), batch.predictions.select(*columns), tolerance=0
    )
    assert list(json.loads(events_df.first().input_data)) == schemas.TRANSACTION.names
    assert (
        request_scoring.rejected_request_table(spark, output).read().count()
        == batch.rejected
    )
    assert (batch.scored + batch.rejected, batch.flagged) == (
        requests_df.count(),
        events_df.filter("prediction = 1").count(),
    )


def test_audit_events_preserve_normalised_amounts(spark, awkward_dir):
    events_df = streams.stream_request_scoring(spark, awkward_dir).withColumnRenamed(
        "prediction_id", "hash"
    )
    columns = ["request_id", "hash", "value", "gas_price"]
    assert_same_rows(
        events_df.select(columns),
        run_sql(features_sql.NORMALIZE_REQUESTS, awkward_dir).select(columns),
    )


def test_running_stream_uses_active_model_and_audits_version_changes(
    spark, tmp_path, output, two_models
):
    store, landing_dir, (model_a, model_b) = (
        ModelStore(spark, f"{tmp_path}/store"),
        tmp_path / "landing",
        two_models,
    )
    history = build_history(
        create_small_df(spark, [transaction()] * 3, schemas.TRANSACTION)
    )
    store.publish(model_a)
    landing_dir.mkdir()
    requests_df = stream_parquet(spark, str(landing_dir), schemas.SCORING_REQUEST)
    query = request_scoring.start_scoring_with_active_model(
        requests_df, store, output, 0, history
    )

    def process_request(request_id: int) -> None:
        write_files(
            landing_dir,
            schemas.SCORING_REQUEST,
            [request(request_id)],
            days_old=365 * request_id,
        )
        query.processAllAvailable()

    try:
        process_request(1)
        store.publish(model_b)
        process_request(2)
        store.activate(model_a.version)
        process_request(3)
    finally:
        query.stop()

    # A model change event has the timestamp of the first batch scored by the new model.
    events_df = (
        scoring_audit_trail(spark, output).read().orderBy("event_time", "event_type")
    )
    assert collect_rows(
        events_df.select("request_id", "risk_score", "old_version", "model_version")
    ) == [
        (None, None, "none", model_a.version),
        (1, 0, None, model_a.version),
        (None, None, model_a.version, model_b.version),
        (2, 0, None, model_b.version),
        (None, None, model_b.version, model_a.version),
        (3, 0, None, model_a.version),
    ]
