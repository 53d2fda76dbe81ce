"""Rebuild a feature file from secured archives when blocks and plaintext addresses are unavailable."""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from chainsieve.functions.packing import pack_columns, unpack_columns
from chainsieve.jobs.feature_files import build_table_report
from chainsieve.jobs.runs import run_with_manifest
from chainsieve.operators.features import (
    DEFAULT_SETTINGS,
    FeatureSettings,
    build_features_and_metadata,
)
from chainsieve.schemas import FEATURES, IDENTIFIERS, SECURED_TRANSACTION
from chainsieve.session import create_small_df
from chainsieve.sources.csv_files import read_csv, write_csv
from chainsieve.sources.json_files import read_json, read_json_arrays
from chainsieve.sources.workspace import stored

# Needed for deduplication, but not used by any feature.
_UNUSED_FIELDS = ("block_number", "nonce", "audit_hash", "encrypted_at")


def rebuild_features(
    spark: SparkSession,
    archive_path: str,
    output_dir: str,
    json_lines: bool = False,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> dict:
    """Write features for all archived records as gzip CSV via ``run_with_manifest``, and return the manifest.

    Each file contains one JSON array or, with ``json_lines``, one record per line as written by the batch run. Runs
    overlap, so records are deduplicated. Pseudonyms are used as addresses and must all share the same salt.
    """

    def rebuild(run_dir: str, _: datetime) -> dict:
        read_fn = read_json if json_lines else read_json_arrays
        records_df = _deduplicate_records(
            read_fn(spark, archive_path, SECURED_TRANSACTION)
        )
        if records_df.isEmpty():
            return {"status": "no_data", "total_transactions": 0, "paths": {}}
        features_df, metadata = build_features_and_metadata(records_df, settings)
        features_df = unpack_columns(stored(features_df), IDENTIFIERS)
        path = f"{run_dir}/features"
        report = build_table_report(features_df, path)
        write_csv(features_df, path, compress=True)
        return (
            metadata
            | report
            | {
                "status": "success",
                "paths": {"archives": archive_path, "features": path},
            }
        )

    return run_with_manifest(spark, output_dir, rebuild)


def read_rebuilt_features(spark: SparkSession, manifest: dict | Row) -> DataFrame:
    if manifest["status"] != "success":
        return create_small_df(spark, [], FEATURES)
    return read_csv(spark, manifest["paths"]["features"], FEATURES)


def _deduplicate_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, then materialize those needed for features, leaving identifiers packed."""
    string_columns = [name for name, dtype in records_df.dtypes if dtype == "string"]
    deduplicated_df = stored(
        pack_columns(records_df, string_columns).distinct().drop(*_UNUSED_FIELDS)
    )
    return unpack_columns(deduplicated_df, ["input"])
