"""Tests for the side outputs and rerun behavior of batch jobs."""

import hashlib
import json
import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chainsieve import schemas
from chainsieve.jobs import (
    archive_rebuild,
    backfill,
    collection,
    feature_run,
    history,
    retention,
    runs,
)
from chainsieve.jobs.audit import load_audit_trail, unreadable_line_table
from chainsieve.plans import audit, audit_sql, features
from chainsieve.plans.collection_sql import RECENT_TRANSACTIONS
from chainsieve.plans.features_sql import build_features_sql
from chainsieve.plans.monitoring_sql import SCORED_PREDICTIONS
from chainsieve.session import create_small_df
from chainsieve.sources.chain_tables import quarantine_table
from chainsieve.sources.csv_files import read_csv
from chainsieve.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    NEW_YEAR,
    address,
    assert_same_rows,
    block,
    collect_rows,
    run_sql,
    transaction,
    tx_hash,
    values,
)

DAY = 86_400


def blocks(spark, *rows: dict):
    return create_small_df(spark, rows, schemas.BLOCK)


def transactions(spark, *rows: dict):
    return create_small_df(spark, rows, schemas.TRANSACTION)


def test_batch_run_splits_cleaned_features_deterministically(spark, sample_dir, output):
    result_df = features.batch_feature_run(spark, sample_dir)
    distinct_sql = f"SELECT DISTINCT * FROM ({build_features_sql(RECENT_TRANSACTIONS, RECENT_TRANSACTIONS)})"
    expected = run_sql(distinct_sql, sample_dir).drop_columns(schemas.IDENTIFIERS)
    assert_same_rows(result_df.drop("split"), expected)
    assert values(result_df, "split").count("test") == math.ceil(expected.num_rows / 5)

    blocks_df = read_table(spark, sample_dir, "chain_blocks")
    rerun = feature_run.run_features(blocks_df.union(blocks_df).repartition(5), output)
    assert_same_rows(feature_run.read_split_files(spark, rerun), result_df, tolerance=0)


def test_batch_run_writes_all_outputs_and_lists_them_in_manifest(spark, output):
    blocks_df = blocks(
        spark,
        block(699, [transaction(1)]),
        block(
            700,
            [transaction(2), transaction(2, nonce=5), transaction(3, to_address=None)],
            hash="cut",
        ),
        block(1000, [transaction(4, eth=3)]),
    )
    feature_run.run_features(
        blocks_df, output, feature_run.RunSettings(hours_back=1, salt=b"made up")
    )
    run = runs.get_latest_manifest(spark, output)

    assert (run.status, run.first_block, run.last_block) == ("success", 700, 1000)
    assert (
        run.total_transactions,
        run.quarantined_transactions,
        run.invalid_headers,
    ) == (3, 1, 1)
    assert (run.removed_rows, run.train_samples, run.test_samples) == (1, 1, 1)
    assert (run.address_count, run.total_transaction_volume) == (2, 5)
    assert {row.column_name: row.median for row in run.summary}[
        "transaction_amount"
    ] == 2
    assert set(run.paths) == {"archive", "all", "train", "test"}
    assert (run.row_count, len(run.columns)) == (2, 23)
    assert ("is_contract_interaction", "boolean", 0) in collect_rows(run.columns)
    assert run.feature_warnings["Missing required feature: sender_balance"] == 2
    pseudonyms = values(
        collection.read_archive(spark, run.paths["archive"]), "from_address"
    )
    assert len(pseudonyms) == 3
    assert hashlib.sha256(address("a").encode()).hexdigest() not in pseudonyms
    assert read_csv(spark, run.paths["all"], feature_run.CLEANED_FEATURES).count() == 2
    assert list(Path(run.paths["test"].removeprefix("file:")).glob("*.csv.gz"))
    quarantined_df = spark.read.parquet(f"{output}/runs/{run.run_id}/quarantine")
    assert values(quarantined_df, "errors") == ["Missing required field: to_address"]


def test_empty_and_failed_runs_are_recorded(spark, output):
    run = feature_run.run_features(
        blocks(spark, block(5, [transaction(value=-1)])), output
    )
    assert feature_run.read_split_files(spark, run).isEmpty()
    assert not list(Path(output).rglob("*.csv.gz"))
    with pytest.raises(Exception, match="number"):
        feature_run.run_features(spark.range(1), output)
    assert sorted(values(runs.read_manifests(spark, output), "status")) == [
        "error",
        "no_data",
    ]
    assert runs.get_latest_manifest(spark, output).status == "no_data"


def test_features_are_rebuilt_from_overlapping_archives(spark, tmp_path, output):
    for run in (
        [transaction(1), transaction(2, eth=2)],
        [transaction(2, eth=2), transaction(2, eth=4)],
    ):
        collection.archive_transactions(transactions(spark, *run), str(tmp_path))
    run = archive_rebuild.rebuild_features(
        spark, f"{tmp_path}/archive_*", output, json_lines=True
    )
    rebuilt_df = archive_rebuild.read_rebuilt_features(spark, run).select(
        "transaction_amount", "sender_total_sent"
    )
    assert_same_rows(rebuilt_df, [(1, 7), (2, 7), (4, 7)])
    assert (run["row_count"], len(run["columns"]), run["address_count"]) == (3, 26, 2)
    hash_stats = {row["column_name"]: row for row in run["text_summary"]}[
        "transaction_hash"
    ]
    assert (hash_stats["unique_count"], hash_stats["most_common"]) == (2, tx_hash(2))


def test_archive_is_timestamped_and_has_no_plaintext_addresses(spark, output):
    df = transactions(spark, transaction(), transaction(gas_price=-1))
    path = Path(
        collection.archive_transactions(df, output, datetime(2025, 2, 3, 4, 5, 6))
    )
    text = "".join(file.read_text() for file in path.glob("part-*"))
    assert "20250203_040506" in path.name
    assert len(text.splitlines()) == 1
    assert address("a") not in text
    assert address("b") not in text
    assert spark.read.parquet(f"{output}/quarantine_*").count() == 1


def test_backfill_overwrites_only_requested_dates(spark, output):
    daily_rows = [transaction(day, timestamp=NEW_YEAR + day * DAY) for day in range(3)]
    backfill.backfill_features(transactions(spark, *daily_rows), output)
    late = [
        transaction(8, timestamp=NEW_YEAR + DAY - 1),
        transaction(9, timestamp=NEW_YEAR + DAY),
    ]
    backfill.backfill_features(
        transactions(spark, daily_rows[0], *late),
        output,
        [date(2025, 1, 1), date(2025, 1, 3)],
    )
    stored_df = backfill.daily_feature_table(spark, output).read()
    assert_same_rows(
        stored_df.select(
            F.day("run_date"), "transaction_hash", "sender_transaction_count"
        ),
        [(1, tx_hash(0), 2), (1, tx_hash(8), 2), (2, tx_hash(1), 1)],
    )


def test_history_merge_is_idempotent(spark, output):
    old = transactions(
        spark,
        transaction(1),
        transaction(2, block_number=999),
        transaction(7, value=None),
    )
    new = transactions(
        spark,
        transaction(2, nonce=None),
        transaction(2, nonce=4),
        transaction(3),
        transaction(hash=""),
    )
    for _ in range(2):
        history.initialize_history(old, output)
        history.merge_into_history(new, output)
        merged_df = history.read_history(spark, output).select(
            "hash", "block_number", "nonce", "origin"
        )
        expected = [
            (tx_hash(1), 100, 0, "kept"),
            (tx_hash(2), 100, 4, "replaced"),
            (tx_hash(3), 100, 0, "inserted"),
        ]
        assert_same_rows(merged_df, expected)
        assert quarantine_table(spark, output).read().count() == 2


def test_retention_keeps_rows_at_cutoff_or_without_timestamp_and_is_idempotent(
    spark, tmp_path
):
    df = create_small_df(
        spark,
        [(time,) for time in (NEW_YEAR - 0.5, NEW_YEAR, None, NAN)],
        "time double",
    )
    for folder, expected in (("first", (4, 1, 3)), ("second", (3, 0, 3))):
        datasets = {"raw": retention.RetentionDataset(df, "time")}
        report = retention.sweep(
            spark, datasets, f"{tmp_path}/{folder}", datetime(2025, 1, 31)
        )
        assert collect_rows(report) == [("raw", *expected), ("total", *expected)]
        df = spark.read.parquet(f"{tmp_path}/{folder}/raw")


def test_partitioned_retention_rewrites_only_boundary_partition_and_matches_full_copy(
    spark, tmp_path, output
):
    times = [NEW_YEAR + hours * 3_600 for hours in range(-48, 72, 6)] + [None, NAN, INF]
    flat = retention.RetentionDataset(
        create_small_df(spark, enumerate(times * 2), "id long, time double"), "time"
    )
    partitioned = retention.store_by_date(flat, f"{tmp_path}/dated")
    stored_files = set((tmp_path / "dated").rglob("*"))
    report = retention.sweep(
        spark, {"plain": flat, "dated": partitioned}, output, datetime(2025, 1, 31, 12)
    )

    assert collect_rows(report)[:2] == [("plain", 46, 20, 26), ("dated", 46, 20, 26)]
    assert dict(
        retention.read_retention_outcomes(spark, f"{output}/dated")
        .select(F.day("date"), "outcome")
        .collect()
    ) == (
        {
            30: "expired",
            31: "expired",
            1: "rewritten",
            2: "kept",
            3: "kept",
            None: "kept",
        }
    )
    assert [
        path.parent.name for path in Path(output, "dated/rewritten").rglob("*.parquet")
    ] == ["date=2025-01-01"]
    assert set((tmp_path / "dated").rglob("*")) == stored_files
    # Corrupt the expired and superseded partitions to verify that they are never read again.
    for day in ("2024-12-30", "2024-12-31", "2025-01-01"):
        next((tmp_path / f"dated/date={day}").glob("*.parquet")).write_text("gone")
    retained_df = retention.read_retained_rows(partitioned, f"{output}/dated")
    assert_same_rows(
        retained_df.drop("date"), retention.read_retained_rows(flat, f"{output}/plain")
    )

    rerun = retention.sweep(
        spark,
        {"again": partitioned._replace(rows=retained_df)},
        output,
        datetime(2025, 1, 31, 12),
    )
    assert collect_rows(rerun)[0] == ("again", 26, 0, 26)


def test_retention_expires_old_rows_in_recent_or_null_partitions(
    spark, tmp_path, output
):
    rows = [
        (NEW_YEAR - 1, date(2025, 1, 9)),
        (NEW_YEAR, date(2025, 1, 9)),
        (-INF, None),
        (None, None),
    ]
    create_small_df(spark, rows, "time double, arrived date").write.parquet(
        f"{tmp_path}/late", partitionBy="arrived"
    )
    dataset = retention.RetentionDataset(
        spark.read.parquet(f"{tmp_path}/late"), "time", "arrived"
    )
    assert collect_rows(
        retention.sweep(spark, {"raw": dataset}, output, datetime(2025, 1, 31))
    )[0] == ("raw", 4, 2, 2)
    assert_same_rows(retention.read_retained_rows(dataset, f"{output}/raw"), rows[1::2])


def test_resumed_audit_load_inserts_only_missing_records(spark, awkward_dir, output):
    sources = [
        read_table(spark, awkward_dir, name)
        for name in ("prediction_log", "model_registry", "service_log")
    ]
    load_audit_trail(spark, output, *(source.sample(0.5, seed=1) for source in sources))
    audit_df = load_audit_trail(spark, output, *sources).read()
    expected = run_sql(audit_sql.AUDIT_TRAIL, awkward_dir)
    assert_same_rows(audit_df.select(*expected.column_names), expected)
    malformed = "SELECT * FROM service_log WHERE json_type(try_cast(line AS JSON)) IS DISTINCT FROM 'OBJECT'"
    assert_same_rows(
        unreadable_line_table(spark, output).read().drop("line_bucket"),
        run_sql(malformed, awkward_dir),
    )


def test_prediction_events_store_input_as_plain_json(spark, awkward_dir):
    logs_by_id = {
        row["log_id"]: row
        for row in run_sql(SCORED_PREDICTIONS, awkward_dir).to_pylist()
    }
    inputs = (
        "transaction_hash",
        "from_address",
        "to_address",
        "value_eth",
        "gas_price",
        "gas_used",
        "block_number",
    )
    for event in audit.prediction_audit(spark, awkward_dir).collect():
        row = logs_by_id.pop(event.log_id)
        row |= {
            name: None
            for name, value in row.items()
            if isinstance(value, float) and not math.isfinite(value)
        }
        assert json.loads(event.input_data) == {name: row[name] for name in inputs}
        assert event[1:5] == (
            "prediction",
            row["timestamp"],
            row["transaction_hash"],
            row["model_version"],
        )
        assert (event.prediction, event.confidence) == (
            row["prediction"],
            row["fraud_score"],
        )
    assert not logs_by_id
