"""Command-line interface: ``python -m chainsieve COMMAND --help``. Each command is a function."""

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainsieve import schemas
from chainsieve.commands import run_command
from chainsieve.jobs import (
    archive_rebuild,
    backfill,
    collection,
    history,
    retention,
    stored_profiles,
)
from chainsieve.jobs.audit import load_audit_trail
from chainsieve.jobs.feature_run import RunSettings, run_features
from chainsieve.jobs.first_model import build_first_model
from chainsieve.jobs.scoring import score_requests
from chainsieve.jobs.training import run_training, run_tuning, build_training_report
from chainsieve.ml.mllib import RandomForest
from chainsieve.ml.model import DEFAULT_ALGORITHM, resolve_algorithm
from chainsieve.ml.stages import Algorithm
from chainsieve.ml.store import ModelStore
from chainsieve.ml.tuning import DEFAULT_NUM_FOLDS
from chainsieve.operators import privacy
from chainsieve.operators.blocks import LOOKBACK_HOURS, extract_block_transactions
from chainsieve.operators.profiles import History
from chainsieve.operators.splitting import SEED, TEST_SHARE
from chainsieve.plans.catalog import all_queries
from chainsieve.sources.json_files import read_json_arrays
from chainsieve.sources.tables import (
    read_landed,
    read_parquet,
    stream_parquet,
    write_parquet,
)
from chainsieve.streaming.address_profiles import (
    address_profile_table,
    start_address_profiles,
)
from chainsieve.streaming.chain_monitor import start_chain_monitor
from chainsieve.streaming.feature_refresh import (
    REFRESH_SECONDS,
    run_feature_refresh_loop,
    refresh_features,
)
from chainsieve.streaming.fraud_rate import fraud_rate_table, start_fraud_rate
from chainsieve.streaming.health import (
    HEARTBEAT_TIMEOUT_SECONDS,
    get_stream_health,
    watching,
)
from chainsieve.streaming.landing_report import (
    LOST_STATUSES,
    list_landed_files,
    summarize_landed_files,
)
from chainsieve.streaming.live_scoring import start_live_scoring
from chainsieve.streaming.message_scoring import start_message_scoring
from chainsieve.streaming.network_windows import (
    network_window_table,
    start_network_windows,
)
from chainsieve.streaming.request_scoring import start_scoring_with_active_model
from chainsieve.streaming.retraining import RetrainingConfig, run_retraining_loop
from chainsieve.streaming.runner import BLOCK_SECONDS, UNTIL_CAUGHT_UP
from chainsieve.streaming.starting_point import StartingPoint

_DEFAULT_FOREST_SETTINGS = RandomForest().settings
# Input schema and start function for each stream that needs no model.
_STREAMS = {
    "chain-monitor": (schemas.BLOCK, start_chain_monitor),
    "message-scoring": (schemas.MESSAGE, start_message_scoring),
    "address-profiles": (schemas.TRANSACTION, start_address_profiles),
    "network-windows": (schemas.TRANSACTION, start_network_windows),
    "fraud-rate": (schemas.PREDICTION_LOG, start_fraud_rate),
}
_UPSERTED_TABLES = {
    "history": history.history_table,
    "address-profiles": address_profile_table,
    "network-windows": network_window_table,
    "fraud-rate": fraud_rate_table,
}


def queries() -> None:
    """List the built-in queries and what each returns."""
    for name, query_fn in all_queries().items():
        print(f"{name:32}{query_fn.__doc__}")


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a built-in query over a directory of tables, and preview the result or write it as Parquet."""
    result_df = all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def feature_run(
    spark: SparkSession,
    blocks: str,
    output: str,
    hours_back: float = LOOKBACK_HOURS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    salt_file: str = "",
) -> None:
    """Build an archive, cleaned features and a train/test split from landed blocks in the lookback window."""
    settings = RunSettings(hours_back, test_share, seed, _read_salt(salt_file))
    _print_json(run_features(_read_blocks(spark, blocks), output, settings))


def feature_refresh(
    spark: SparkSession,
    landing: str,
    output: str,
    hours_back: float = LOOKBACK_HOURS,
    interval: float = REFRESH_SECONDS,
    salt_file: str = "",
    archive: str = "",
    once: bool = False,
) -> None:
    """Periodically rerun the feature job over the blocks landed so far, continuing after failures."""
    blocks_df = stream_parquet(spark, landing, schemas.BLOCK, archive=archive)
    settings = RunSettings(hours_back, salt=_read_salt(salt_file))
    if once:
        _print_json(refresh_features(blocks_df, output, settings))
    else:
        run_feature_refresh_loop(blocks_df, output, interval, settings, _print_json)


def retrain(
    spark: SparkSession,
    landing: str,
    output: str,
    hours_back: float = LOOKBACK_HOURS,
    interval: float = REFRESH_SECONDS,
    algorithm: str = DEFAULT_ALGORITHM,
    min_auc: float = 0.0,
    registry: str = "",
    salt_file: str = "",
    archive: str = "",
    once: bool = False,
) -> None:
    """Periodically refresh the features, publishing a new model to <output>/store after each refresh."""
    blocks = stream_parquet(spark, landing, schemas.BLOCK, archive=archive)
    store = ModelStore(spark, f"{output}/store")
    config = RetrainingConfig(store, algorithm, min_auc or None)
    if registry:
        store.register(read_parquet(spark, registry, schemas.MODEL_REGISTRY))
    settings = RunSettings(hours_back, salt=_read_salt(salt_file))
    run_retraining_loop(
        blocks,
        output,
        config,
        UNTIL_CAUGHT_UP if once else interval,
        settings,
        _print_json,
    )


def rebuild_features(
    spark: SparkSession, archives: str, output: str, json_lines: bool = False
) -> None:
    """Rebuild, validate and summarise a feature file from a directory of overlapping JSON archives."""
    _print_json(archive_rebuild.rebuild_features(spark, archives, output, json_lines))


def first_model(
    spark: SparkSession,
    blocks: str,
    output: str,
    hours_back: float = LOOKBACK_HOURS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    algorithm: str = DEFAULT_ALGORITHM,
    trees: int = _DEFAULT_FOREST_SETTINGS.trees,
    max_depth: int = _DEFAULT_FOREST_SETTINGS.max_depth,
    min_leaf_rows: int = _DEFAULT_FOREST_SETTINGS.min_leaf_rows,
    registry: str = "",
    salt_file: str = "",
) -> None:
    """Build feature files from landed blocks, then train and publish a model and write its predictions."""
    settings = RunSettings(hours_back, test_share, seed, _read_salt(salt_file))
    estimator = _build_algorithm(
        algorithm, trees=trees, max_depth=max_depth, min_leaf_rows=min_leaf_rows
    )
    registry_df = (
        read_parquet(spark, registry, schemas.MODEL_REGISTRY) if registry else None
    )
    result = build_first_model(
        _read_blocks(spark, blocks), output, settings, estimator, registry_df
    )
    _print_json(
        {
            "status": result.manifest["status"],
            "model_version": result.version,
            "seconds": result.seconds,
        }
    )


def export_blocks(
    spark: SparkSession, blocks: str, first: int, last: int, output: str
) -> None:
    """Export the valid transactions in a block range as CSV."""
    print(
        collection.export_block_range(_read_blocks(spark, blocks), first, last, output)
    )


def validate(spark: SparkSession, transactions: str, output: str) -> None:
    """Write valid transactions to a table and quarantine invalid ones with their errors."""
    valid, quarantined = collection.validate_and_write_transactions(
        _read_transactions(spark, transactions), output
    )
    print(f"{valid.count()} valid, {quarantined.count()} quarantined")


def archive(
    spark: SparkSession, transactions: str, output: str, salt_file: str = ""
) -> None:
    """Archive valid transactions as JSON with audit hashes and pseudonymised addresses."""
    print(
        collection.archive_transactions(
            _read_transactions(spark, transactions), output, salt=_read_salt(salt_file)
        )
    )


def merge_history(
    spark: SparkSession, blocks: str, output: str, first_load: str = ""
) -> None:
    """Upsert transactions from landed blocks into the history table, after an optional initial load."""
    if first_load:
        history.initialize_history(_read_transactions(spark, first_load), output)
    history.merge_into_history(
        extract_block_transactions(_read_blocks(spark, blocks)), output
    )


def store_profiles(spark: SparkSession, transactions: str, output: str) -> None:
    """Store the address and network profiles used to enrich scoring requests."""
    stored_profiles.store_profiles(_read_transactions(spark, transactions), output)


def backfill_days(
    spark: SparkSession, transactions: str, output: str, dates: str = ""
) -> None:
    """Backfill daily features and record the runs, for all dates or the given comma-separated ISO dates."""
    days = [date.fromisoformat(day) for day in dates.split(",") if day]
    backfill.backfill_features(_read_transactions(spark, transactions), output, days)
    backfill.record_daily_runs(_read_transactions(spark, transactions), output, days)


def store_by_date(
    spark: SparkSession, table: str, time_column: str, output: str
) -> None:
    """Append a Parquet table to a table partitioned by the UTC date of an epoch-seconds column."""
    retention.store_by_date(
        retention.RetentionDataset(spark.read.parquet(table), time_column), output
    )


def sweep(
    spark: SparkSession,
    transactions: str,
    features: str,
    output: str,
    as_of: str,
    days: int = retention.RETENTION_DAYS,
    date_column: str = "",
) -> None:
    """Expire raw and processed rows past retention as of an ISO timestamp, by partition if a date column is given."""
    datasets = {
        "raw": retention.RetentionDataset(
            spark.read.parquet(transactions), "timestamp", date_column or None
        ),
        "processed": retention.RetentionDataset(
            spark.read.parquet(features), "block_time", date_column or None
        ),
    }
    retention.sweep(spark, datasets, output, datetime.fromisoformat(as_of), days).show()


def load_audit(
    spark: SparkSession,
    output: str,
    predictions: str = "",
    registry: str = "",
    log: str = "",
) -> None:
    """Append events from a prediction log, a model registry and a service log to the audit trail."""
    sources = (
        (predictions, schemas.PREDICTION_LOG),
        (registry, schemas.MODEL_REGISTRY),
        (log, schemas.SERVICE_LOG),
    )
    load_audit_trail(
        spark,
        output,
        *(
            read_parquet(spark, path, schema) if path else None
            for path, schema in sources
        ),
    )


def encrypt(
    spark: SparkSession, table: str, columns: str, key_file: str, output: str
) -> None:
    """Encrypt comma-separated columns of a Parquet table with the hex key in a local file."""
    privacy.encrypt_columns(
        spark.read.parquet(table), _read_secret(key_file), columns.split(",")
    ).write.parquet(output)


def decrypt(
    spark: SparkSession,
    table: str,
    columns: str,
    key_file: str,
    output: str,
    strict: bool = False,
) -> None:
    """Decrypt comma-separated columns of a Parquet table with the hex key in a local file."""
    decrypted = privacy.decrypt_columns(
        spark.read.parquet(table), _read_secret(key_file), columns.split(","), strict
    )
    decrypted.write.parquet(output)


def train(
    spark: SparkSession,
    data_path: str,
    store: str,
    algorithm: str = DEFAULT_ALGORITHM,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    trees: int = _DEFAULT_FOREST_SETTINGS.trees,
    max_depth: int = _DEFAULT_FOREST_SETTINGS.max_depth,
    min_leaf_rows: int = _DEFAULT_FOREST_SETTINGS.min_leaf_rows,
    reason: str = "training run",
) -> None:
    """Train on feature CSV, then save, register, audit and activate the model in a model store."""
    model_store = ModelStore(spark, store)
    estimator = _build_algorithm(
        algorithm, trees=trees, max_depth=max_depth, min_leaf_rows=min_leaf_rows
    )
    model, _ = run_training(model_store, data_path, estimator, test_share, seed, reason)
    build_training_report(model_store, model.version).show(
        truncate=False, vertical=True
    )


def tune(
    spark: SparkSession,
    data_path: str,
    store: str,
    grid: str,
    algorithm: str = DEFAULT_ALGORITHM,
    folds: int = DEFAULT_NUM_FOLDS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> None:
    """Cross-validate a JSON hyperparameter grid such as {"max_depth": [5, 10]}, and publish the best model."""
    model_store = ModelStore(spark, store)
    model, trials = run_tuning(
        model_store, data_path, json.loads(grid), algorithm, folds, test_share, seed
    )
    _print_json(
        {
            "model_version": model.version,
            "parameters": model.parameters,
            "trials": trials,
        }
    )


def activate(
    spark: SparkSession, store: str, version: str, reason: str = "activated by hand"
) -> None:
    """Make a saved version the store's active model. Running scoring streams switch to it."""
    ModelStore(spark, store).activate(version, reason)


def score(
    spark: SparkSession, requests: str, model_path: str, output: str, profiles: str = ""
) -> None:
    """Score a table of requests with a saved model, optionally enriching them with stored profiles."""
    requests_df = read_parquet(spark, requests, schemas.SCORING_REQUEST)
    run = score_requests(
        requests_df, model_path, output, _load_optional_profiles(spark, profiles)
    )
    print(
        f"{run.scored} scored, {run.flagged} flagged, {run.rejected} rejected in {run.seconds:.1f} s"
    )


def score_stream(
    spark: SparkSession,
    landing: str,
    store: str,
    output: str,
    profiles: str = "",
    interval: float = BLOCK_SECONDS,
    archive: str = "",
    once: bool = False,
) -> None:
    """Score requests as they land, always with the store's active model."""
    requests = stream_parquet(spark, landing, schemas.SCORING_REQUEST, archive=archive)
    trigger = UNTIL_CAUGHT_UP if once else interval
    context = _load_optional_profiles(spark, profiles)
    with watching(spark, output):
        start_scoring_with_active_model(
            requests, ModelStore(spark, store), output, trigger, context
        ).awaitTermination()


def score_chain(
    spark: SparkSession,
    landing: str,
    model_path: str,
    output: str,
    interval: float = BLOCK_SECONDS,
    archive: str = "",
    once: bool = False,
) -> None:
    """Score and audit new transactions, and show flagged ones. The first run starts from the chain head."""

    def show_alerts(flagged_df: DataFrame) -> None:
        print(
            f"{flagged_df.count()} transactions flagged, of which these are the likeliest frauds:"
        )
        ranked_df = flagged_df.orderBy("confidence", ascending=False)
        ranked_df.select(
            "block_number", "transaction_hash", "transaction_amount", "confidence"
        ).show(truncate=False)

    blocks_df = stream_parquet(spark, landing, schemas.BLOCK, archive=archive)
    landed_df = read_landed(spark, landing, schemas.BLOCK)
    trigger = UNTIL_CAUGHT_UP if once else interval
    with watching(spark, output):
        start_live_scoring(
            blocks_df, landed_df, model_path, output, trigger, show_alerts
        ).awaitTermination()


def stream(
    spark: SparkSession,
    name: str,
    landing: str,
    output: str,
    interval: float = BLOCK_SECONDS,
    archive: str = "",
    from_head: bool = False,
    once: bool = False,
) -> None:
    """Stream a landing directory at an interval, or catch up once. The chain monitor can start from the chain head."""
    schema, start_stream = _STREAMS[name]
    stream_df = stream_parquet(spark, landing, schema, archive=archive)
    if from_head:
        if schema != schemas.BLOCK:
            raise SystemExit("Only a stream of blocks has a head to start from")
        stream_df = StartingPoint.of(output, read_landed(spark, landing, schema)).later(
            stream_df
        )
    with watching(spark, output):
        start_stream(
            stream_df, output, UNTIL_CAUGHT_UP if once else interval
        ).awaitTermination()


def health(
    spark: SparkSession, output: str, silent_seconds: float = HEARTBEAT_TIMEOUT_SECONDS
) -> None:
    """Report on the latest run of the stream writing to a directory. Exit with 1 on failure or heartbeat timeout."""
    latest_run = (
        get_stream_health(spark, output, silent_seconds)
        .orderBy("started_at", ascending=False)
        .first()
    )
    if latest_run is None:
        raise SystemExit(f"No stream has reported in {output}")
    _print_json(latest_run.asDict())
    if latest_run.status in ("failed", "silent"):
        raise SystemExit(1)


def landing_report(
    spark: SparkSession, landing: str, output: str, target: str = ""
) -> None:
    """Count a stream's processed and pending landed files, and fail if any was replaced or is missing.

    With --target, also write one row per file to a new Parquet table at that path.
    """
    files_df = list_landed_files(spark, landing, output)
    summary_df = summarize_landed_files(
        write_parquet(files_df, target) if target else files_df
    ).orderBy("status")
    by_status = {row.pop("status"): row for row in summary_df.toArrow().to_pylist()}
    _print_json(by_status)
    if any(status in by_status for status in LOST_STATUSES):
        raise SystemExit(1)


def export_table(spark: SparkSession, name: str, output: str, target: str) -> None:
    """Export a snapshot of an upserted table as a new Parquet table. Safe to run while its writer is active."""
    _UPSERTED_TABLES[name](spark, output).read().write.parquet(target)


COMMANDS = (
    queries,
    query,
    feature_run,
    feature_refresh,
    retrain,
    rebuild_features,
    first_model,
    export_blocks,
    validate,
    archive,
    merge_history,
    store_profiles,
    backfill_days,
    store_by_date,
    sweep,
    load_audit,
    encrypt,
    decrypt,
    train,
    tune,
    activate,
    score,
    score_stream,
    score_chain,
    stream,
    health,
    landing_report,
    export_table,
)


def main(argv: Sequence[str] | None = None) -> None:
    name_choices = {
        query: list(all_queries()),
        stream: list(_STREAMS),
        export_table: list(_UPSERTED_TABLES),
    }
    run_command(
        "chainsieve",
        "Fraud analytics for blockchain transactions",
        COMMANDS,
        argv,
        name_choices,
    )


def _print_json(report: dict) -> None:
    print(json.dumps(report, indent=2, default=str), flush=True)


def _build_algorithm(name: str, **settings: int) -> Algorithm:
    """Build the named algorithm, ignoring any settings it does not support."""
    algorithm = resolve_algorithm(name)
    return algorithm.with_settings(
        **{
            param: value
            for param, value in settings.items()
            if algorithm.hasParam(param)
        }
    )


def _read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet, or one JSON array per file if the path or glob ends in ``.json``."""
    return (read_json_arrays if path.endswith(".json") else read_parquet)(
        spark, path, schema
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return _read_input(spark, path, schemas.BLOCK)


def _read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return _read_input(spark, path, schemas.TRANSACTION)


def _load_optional_profiles(spark: SparkSession, path: str) -> History | None:
    return stored_profiles.load_profiles(spark, path) if path else None


def _read_salt(path: str) -> bytes:
    return _read_secret(path) if path else b""


def _read_secret(path: str) -> bytes:
    """Read a hex-encoded secret from a file, since CLI arguments leak into process lists and shell history."""
    return bytes.fromhex(Path(path).read_text())
