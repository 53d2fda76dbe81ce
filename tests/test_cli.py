"""End-to-end CLI tests, from landed files to scored requests."""

import json
import re

import pytest

from chainsieve.cli import main
from chainsieve.jobs.backfill import daily_feature_table, read_daily_runs
from chainsieve.jobs.history import read_history
from chainsieve.ml.store import ModelStore
from chainsieve.plans import collection_sql, streams_sql
from chainsieve.streaming.fraud_rate import fraud_rate_table
from tests.support import assert_same_rows, block, run_sql, transaction, values


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    """Return a CLI runner that expands ``IN`` to the input directory and ``OUT`` to a temporary directory."""

    def run_command(command: str) -> str:
        dirs = {"IN": awkward_dir, "OUT": str(tmp_path)}
        main(
            [
                re.sub("^(IN|OUT)", lambda match: dirs[match[0]], arg)
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_blocks_to_scored_requests(spark, run, tmp_path):
    manifest = json.loads(
        run("feature-run IN/chain_blocks.parquet OUT --hours-back 48 --test-share 0.5")
    )
    assert manifest["last_block"] - manifest["first_block"] == 14_400
    assert manifest["test_samples"] - manifest["train_samples"] in (0, 1)
    report = run(
        f"train OUT/runs/{manifest['run_id']}/all OUT/store --algorithm isolation_forest --trees 7"
    )
    assert "isolation_forest" in report

    store = ModelStore(spark, f"{tmp_path}/store")
    model = store.load()
    version = store.active_version()
    n_train = manifest["row_count"] * 4 // 5
    assert (model.parameters["trees"], len(model.classifier.settings.cuts)) == (7, 7)
    assert [model.metrics[key]["samples"] for key in ("train", "test")] == [
        n_train,
        manifest["row_count"] - n_train,
    ]
    assert model.training_seconds > 0
    assert_same_rows(
        store.registry().select("version", "train_samples"), [(version, n_train)]
    )
    changes_df = store.trail.read().select("event_type", "old_version", "model_version")
    assert_same_rows(changes_df, [("model_change", "none", version)])

    run(f"activate OUT/store {version}")
    run("store-profiles IN/chain_transactions.parquet OUT/profiles")
    totals = run(
        f"score IN/scoring_requests.parquet OUT/store/models/{version} OUT/batch --profiles OUT/profiles"
    )
    run("score-stream IN/scoring_requests.parquet OUT/store OUT/stream --once")
    streamed_count = (
        spark.read.parquet(f"{tmp_path}/stream/audit")
        .filter("event_type = 'prediction'")
        .count()
    )
    assert totals.startswith(f"{streamed_count} scored")
    assert re.search(r"in \d+\.\d s", totals)


def test_first_model_command_trains_from_raw_json(spark, run, tmp_path):
    (tmp_path / "blocks.json").write_text(
        json.dumps([block(1, [transaction(n, eth=n) for n in range(12)])])
    )
    options = "--trees 3 --max-depth 2 --registry IN/model_registry.parquet"
    report = json.loads(run(f"first-model OUT/*.json OUT/first {options}"))
    assert list(report["seconds"]) == ["features", "training", "scoring"]
    predictions_df = spark.read.parquet(
        f"{tmp_path}/first/predictions/{report['model_version']}"
    )
    assert_same_rows(
        predictions_df.groupBy("split").count(),
        [("test", 3), ("validation", 2), ("train", 7)],
    )
    assert sorted(values(predictions_df, "transaction_amount")) == list(range(12))
    store = ModelStore(spark, f"{tmp_path}/first/store")
    assert (store.registry().count(), store.load().parameters["max_depth"]) == (4, 2)


def test_tuning_publishes_best_hyperparameters(spark, run, tmp_path):
    (tmp_path / "bands.csv").write_text(
        "x,label\n" + "".join(f"{x},{int(20 <= x < 40)}\n" for x in range(60))
    )
    report = json.loads(
        run('tune OUT/bands.csv OUT/store {"max_depth":[1,3],"trees":[4]} --folds 2')
    )
    model = ModelStore(spark, f"{tmp_path}/store").load()
    assert (model.version, model.parameters["max_depth"], len(report["trials"])) == (
        report["model_version"],
        3,
        2,
    )
    assert (model.train_samples, model.metrics["test"]["samples"]) == (48, 12)


def test_transaction_job_commands(spark, run, awkward_dir, tmp_path):
    assert "quarantined" in run("validate IN/chain_transactions.parquet OUT/screened")
    assert "archive_" in run("archive IN/chain_transactions.parquet OUT/archives")
    assert "transactions" in run("export-blocks IN/chain_blocks.parquet 0 9 OUT/export")
    assert "total" in run(
        "sweep IN/chain_transactions.parquet IN/feature_exports.parquet OUT/kept 2025-02-15 --days 9"
    )
    run("store-by-date IN/chain_transactions.parquet timestamp OUT/raw")
    run("store-by-date IN/feature_exports.parquet block_time OUT/processed")
    partitioned_report = run(
        "sweep OUT/raw OUT/processed OUT/by-date 2025-02-15T06:00 --date-column date"
    )
    assert partitioned_report == run(
        "sweep OUT/raw OUT/processed OUT/copied 2025-02-15T06:00"
    )

    run(
        "merge-history IN/chain_blocks.parquet OUT/merged --first-load IN/chain_transactions.parquet"
    )
    run("export-table history OUT/merged OUT/exported")
    merged_df = read_history(spark, f"{tmp_path}/merged")
    assert_same_rows(
        merged_df, run_sql(collection_sql.TRANSACTION_HISTORY_MERGE, awkward_dir)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/exported"), merged_df.drop("origin")
    )

    run("backfill-days IN/chain_transactions.parquet OUT/daily --dates 2025-01-02")
    (daily_run,) = read_daily_runs(spark, f"{tmp_path}/daily").collect()
    assert (
        daily_feature_table(spark, f"{tmp_path}/daily").read().count()
        == daily_run.total_transactions
    )


def test_query_audit_and_stream_commands(spark, run, awkward_dir, tmp_path):
    assert "The newest landed block" in run("queries")
    assert "latest_block" in run("query chain_head IN")
    run("load-audit OUT/trail --registry IN/model_registry.parquet")
    assert spark.read.parquet(f"{tmp_path}/trail/audit").count() == 3
    run("stream fraud-rate IN/prediction_log.parquet OUT/rates --once")
    rates_df = fraud_rate_table(spark, f"{tmp_path}/rates").read()
    assert_same_rows(rates_df, run_sql(streams_sql.STREAM_FRAUD_RATE, awkward_dir))
    assert json.loads(run("health OUT/rates"))["status"] == "stopped"
    with pytest.raises(SystemExit, match="No stream"):
        run("health OUT/trail")
    with pytest.raises(SystemExit):
        run("query no_such_query IN")


def test_encryption_round_trip_with_key_file(spark, run, awkward_dir, tmp_path):
    # Dummy key for testing only.
    (tmp_path / "key").write_text("ab" * 32 + "\n")
    run("encrypt IN/service_log.parquet line OUT/key OUT/locked")
    run("decrypt OUT/locked line OUT/key OUT/opened --strict")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/opened"),
        run_sql("FROM service_log", awkward_dir),
    )
