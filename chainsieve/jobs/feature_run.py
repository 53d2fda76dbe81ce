"""Batch pipeline that turns raw blocks into a pseudonymised archive, cleaned features, and train and test files."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from chainsieve.jobs.collection import collect_blocks, write_archive
from chainsieve.jobs.feature_files import build_table_report
from chainsieve.jobs.runs import run_with_manifest
from chainsieve.operators.blocks import (
    LOOKBACK_HOURS,
    filter_block_range,
    get_latest_block_number,
    get_lookback_range,
)
from chainsieve.operators.cleaning import drop_identifiers
from chainsieve.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    build_features_and_metadata,
)
from chainsieve.operators.splitting import (
    SEED,
    TEST_SHARE,
    compute_test_size,
    train_test_split,
)
from chainsieve.schemas import FEATURES, IDENTIFIERS, STRING, build_schema
from chainsieve.session import run_concurrently, create_small_df
from chainsieve.sources.csv_files import read_csv, write_csv
from chainsieve.sources.tables import write_parquet

CLEANED_FEATURES = build_schema(
    **{
        feature.name: feature.dataType
        for feature in FEATURES
        if feature.name not in IDENTIFIERS
    }
)

_SIDES = ("train", "test")


@dataclass(frozen=True)
class RunSettings:
    """Settings for a feature run. ``salt`` is used to pseudonymise the archive.

    ``keep_snapshot`` also writes the features before cleaning, which contain plaintext addresses.
    """

    hours_back: float = LOOKBACK_HOURS
    test_share: float = TEST_SHARE
    seed: int = SEED
    salt: bytes = field(default=b"", repr=False)
    features: FeatureSettings = DEFAULT_SETTINGS
    keep_snapshot: bool = False


DEFAULT_RUN = RunSettings()


def run_features(
    blocks: DataFrame, output: str, settings: RunSettings = DEFAULT_RUN
) -> dict:
    """Process the blocks in the lookback window using ``run_with_manifest``, and return the manifest.

    The status is ``success``, or ``no_data`` if the window contains no valid transactions.
    """
    return run_with_manifest(
        blocks.sparkSession, output, partial(process_blocks, blocks, settings)
    )


def read_split_files(spark: SparkSession, manifest: dict | Row) -> DataFrame:
    """Read a run's train and test files into one DataFrame with a ``split`` column."""
    if manifest["status"] != "success":
        return create_small_df(spark, [], build_schema(CLEANED_FEATURES, split=STRING))
    train_df, test_df = (
        read_csv(spark, manifest["paths"][split], CLEANED_FEATURES).withColumn(
            "split", lit(split)
        )
        for split in _SIDES
    )
    return train_df.unionByName(test_df)


def process_blocks(
    blocks: DataFrame, settings: RunSettings, folder: str, started: datetime
) -> dict:
    """Write all run outputs to ``folder`` and return the fields for the run's manifest."""
    first_block, last_block = get_lookback_range(
        get_latest_block_number(blocks) or 0, settings.hours_back
    )
    transactions, quarantined_count, invalid_header_count = collect_blocks(
        filter_block_range(blocks, first_block, last_block), folder
    )
    collection_stats = {
        "first_block": first_block,
        "last_block": last_block,
        "invalid_headers": invalid_header_count,
        "quarantined_transactions": quarantined_count,
    }
    if transactions.isEmpty():
        return collection_stats | {
            "status": "no_data",
            "total_transactions": 0,
            "paths": {},
        }

    archive_path, feature_report = run_concurrently(
        blocks.sparkSession,
        lambda: write_archive(transactions, folder, started, settings.salt),
        lambda: _write_features(transactions, folder, settings),
    )
    return (
        collection_stats
        | feature_report
        | {
            "status": "success",
            "paths": feature_report["paths"] | {"archive": archive_path},
        }
    )


def _write_features(
    transactions: DataFrame, folder: str, settings: RunSettings
) -> dict:
    """Build, clean, split and write features. Valid transactions yield no missing values, so nothing is imputed."""
    features, metadata = build_features_and_metadata(transactions, settings.features)
    paths = {name: f"{folder}/{name}" for name in ("all", *_SIDES)}
    if settings.keep_snapshot:
        paths["snapshot"] = f"{folder}/snapshot"
        features = write_parquet(features, paths["snapshot"])
    split_df = drop_identifiers(
        train_test_split(
            features.distinct(), settings.test_share, settings.seed, distinct=True
        )
    )
    tables = {"all": split_df.drop("split")} | {
        split: split_df.filter(col("split") == split).drop("split") for split in _SIDES
    }

    report = build_table_report(tables["all"], paths["all"])
    write_tasks = (
        partial(write_csv, df, paths[name], compress=True)
        for name, df in tables.items()
    )
    run_concurrently(transactions.sparkSession, *write_tasks)
    row_count = report["row_count"]
    test_count = compute_test_size(report["row_count"], settings.test_share)
    counts = {
        "removed_rows": metadata["total_transactions"] - row_count,
        "train_samples": row_count - test_count,
    }
    return metadata | report | counts | {"test_samples": test_count, "paths": paths}
