"""Streaming jobs that start from the current chain head."""

import json

import pytest

from chainsieve import schemas
from chainsieve.cli import main
from chainsieve.jobs.scoring import scoring_audit_trail
from chainsieve.ml.mllib import RandomForest
from chainsieve.ml.model import fit_model
from chainsieve.session import create_small_df
from chainsieve.sources.chain_tables import quarantine_table, transaction_table
from chainsieve.sources.tables import read_landed, stream_parquet
from chainsieve.streaming.live_scoring import live_prediction_table, start_live_scoring
from chainsieve.streaming.runner import UNTIL_CAUGHT_UP
from tests.support import (
    assert_same_rows,
    block,
    transaction,
    tx_hash,
    values,
    write_files,
)


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory) -> str:
    """Save a model that flags amounts far above 1 ETH and return its path."""
    path = str(tmp_path_factory.mktemp("live") / "model")
    train_df = create_small_df(
        spark, [(1.0, 0), (500.0, 1)] * 20, "transaction_amount double, label int"
    )
    fit_model(train_df, RandomForest(trees=3)).save(spark, path)
    return path


def test_scores_audits_and_alerts_only_on_blocks_above_initial_head(
    spark, tmp_path, output, model_path
):
    landing_dir, alerts = tmp_path / "landing", []

    def run_once(
        *blocks: dict,
        days_old: int = 0,
        alert=lambda df: alerts.extend(values(df, "block_number")),
    ):
        write_files(landing_dir, schemas.BLOCK, blocks, days_old=days_old)
        stream_df, landed_df = (
            read(spark, str(landing_dir), schemas.BLOCK)
            for read in (stream_parquet, read_landed)
        )
        start_live_scoring(
            stream_df, landed_df, model_path, output, UNTIL_CAUGHT_UP, alert
        ).awaitTermination()

    run_once(
        block(10, [transaction(1, eth=500), transaction(2), transaction(3, value=None)])
    )
    latest_block = block(
        30,
        [
            transaction(4, eth=500),
            transaction(5, sender="c"),
            transaction(6, gas_price=-1),
        ],
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        run_once(latest_block, alert=lambda _: 1 / 0)
    run_once(
        latest_block,
        block(9, [transaction(7, eth=500)]),
        block(11, [transaction(4, eth=500)]),
        days_old=365,
    )

    predictions_df = live_prediction_table(spark, output).read()
    assert_same_rows(
        predictions_df.select(
            "transaction_hash", "block_number", "sender_total_sent", "prediction"
        ),
        [(tx_hash(4), 30, 501, 1), (tx_hash(5), 30, 0, 0), (tx_hash(4), 11, 501, 1)],
    )
    assert alerts == [30, 11]
    assert values(quarantine_table(spark, output).read(), "hash") == [tx_hash(6)]
    audit_df = scoring_audit_trail(spark, output).read()
    cols = ["prediction", "confidence", "risk_score", "model_version"]
    assert_same_rows(
        audit_df.select("prediction_id", "event_time", *cols),
        predictions_df.select("transaction_hash", "prediction_time", *cols),
    )
    assert sorted(
        json.loads(text)["block_number"] for text in values(audit_df, "input_data")
    ) == [11, 30, 30]


def test_scores_all_blocks_when_landing_zone_starts_empty(
    spark, tmp_path, output, model_path, capsys
):
    command = ["score-chain", f"{tmp_path}/landing", model_path, output, "--once"]
    main(command)
    write_files(
        tmp_path / "landing",
        schemas.BLOCK,
        [block(0, [transaction(1, eth=500), transaction(2)])],
    )
    main(command)
    assert values(
        live_prediction_table(spark, output).read(), "sender_transaction_count"
    ) == [0, 0]
    stdout = capsys.readouterr().out
    assert tx_hash(1) in stdout and tx_hash(2) not in stdout


def test_chain_monitor_can_start_from_head(spark, tmp_path, output):
    for numbers in ([5], [4, 7], [6]):
        write_files(
            tmp_path / "landing",
            schemas.BLOCK,
            [block(number, [transaction()]) for number in numbers],
        )
        main(
            [
                "stream",
                "chain-monitor",
                f"{tmp_path}/landing",
                output,
                "--from-head",
                "--once",
            ]
        )
    assert sorted(values(transaction_table(spark, output).read(), "block_number")) == [
        6,
        7,
    ]
