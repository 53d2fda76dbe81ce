"""Queries for address and network profiling, feature engineering and rule-based scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainsieve.functions.rules import reasons, rule_score
from chainsieve.jobs import backfill
from chainsieve.jobs.collection import quarantine_rows
from chainsieve.jobs.feature_run import read_split_files, run_features
from chainsieve.jobs.stored_profiles import load_profiles, store_profiles
from chainsieve.operators import features, profiles, requests, risk, trailing
from chainsieve.operators.validation import filter_valid_rows
from chainsieve.sources.tables import read_table
from chainsieve.sources.workspace import new_scratch_folder


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's amounts in ETH, Gwei and USD, contract flag and gas efficiency."""
    return features.basic_features(read_table(spark, data_dir, "chain_transactions"))


def address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sent and received totals, activity times and counterparty counts for each address."""
    return profiles.address_profile(_read_valid_transactions(spark, data_dir))


def approx_address_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and sketch-based estimates of distinct recipients and senders for each address."""
    return profiles.approx_counterparties(_read_valid_transactions(spark, data_dir))


def network_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the network in one row: gas prices, volume, frequency, gas usage and contract call ratio."""
    return profiles.network_profile(_read_valid_transactions(spark, data_dir))


def batch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts and network statistics recorded by a feature run over the full history."""
    return profiles.compute_run_metadata(_read_valid_transactions(spark, data_dir))


def sender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sender features computed from the valid history to every transaction, including invalid ones."""
    df = read_table(spark, data_dir, "chain_transactions").select(
        "hash", "from_address"
    )
    return features.with_sender_features(
        df, profiles.build_history(_read_valid_transactions(spark, data_dir))
    )


def receiver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add recipient features computed from the valid history to every transaction, including invalid ones."""
    df = read_table(spark, data_dir, "chain_transactions").select("hash", "to_address")
    return features.with_receiver_features(
        df, profiles.build_history(_read_valid_transactions(spark, data_dir))
    )


def network_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's amount and gas price with network statistics from the valid history."""
    df = basic_features(spark, data_dir).select(
        "transaction_hash", "transaction_amount", "gas_price"
    )
    return features.with_network_context(
        df, profiles.build_history(_read_valid_transactions(spark, data_dir))
    )


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core feature table: context features, anomaly ratios and a risk score per valid transaction."""
    return features.fraud_features(_read_valid_transactions(spark, data_dir))


def context_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's features and risk score without historical context."""
    return features.context_free_features(
        read_table(spark, data_dir, "chain_transactions")
    )


def trailing_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender and recipient statistics over a trailing 24-hour window for each valid transaction."""
    return trailing.trailing_address_features(_read_valid_transactions(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore exported feature rows with the risk rules, keeping the original score for comparison."""
    return read_table(spark, data_dir, "feature_exports").select(
        "transaction_hash",
        col("risk_score").alias("exported_score"),
        rule_score().alias("risk_score"),
        reasons().alias("reasons"),
    )


def riskiest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk transactions and the rules each one triggers."""
    return risk.get_riskiest_transactions(fraud_features(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each risk rule triggers and how it performs against reviewed fraud labels."""
    transactions, log = (
        read_table(spark, data_dir, name)
        for name in ("chain_transactions", "prediction_log")
    )
    return risk.backtest_rules(risk.features_with_outcomes(transactions, log))


def batch_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch feature job on the last 24 hours of ingested blocks and return the train and test rows."""
    manifest = run_features(
        read_table(spark, data_dir, "chain_blocks"),
        new_scratch_folder(spark, "feature-run"),
    )
    return read_split_files(spark, manifest)


def daily_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill features for the full history, one run per day, and return the table partitioned by day."""
    output_dir = new_scratch_folder(spark, "backfill")
    backfill.backfill_features(
        read_table(spark, data_dir, "chain_transactions"), output_dir
    )
    return backfill.daily_feature_table(spark, output_dir).read()


def run_manifest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each daily feature run's manifest of counts and network statistics."""
    output_dir = new_scratch_folder(spark, "daily-runs")
    backfill.record_daily_runs(
        read_table(spark, data_dir, "chain_transactions"), output_dir
    )
    return backfill.read_daily_runs(spark, output_dir).drop("processed_at")


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scoring requests to transactions in Wei, quarantining those that cannot be converted."""
    return _get_accepted_requests(
        requests.normalize_requests(read_table(spark, data_dir, "scoring_requests"))
    )


def request_features_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and a risk score for new requests using stored historical profiles."""
    profile_dir = new_scratch_folder(spark, "profiles")
    store_profiles(read_table(spark, data_dir, "chain_transactions"), profile_dir)
    accepted, _ = requests.normalize_requests(
        read_table(spark, data_dir, "scoring_requests")
    )
    return features.features_from_history(
        accepted, load_profiles(spark, profile_dir), keep=["request_id"]
    )


def quick_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heuristic score, risk level and fraud flag per request, quarantining incomplete requests."""
    return _get_accepted_requests(
        requests.quick_scores(read_table(spark, data_dir, "scoring_requests"))
    )


def quick_score_lite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fallback score for every request using only its amount and gas price."""
    return requests.lite_scores(read_table(spark, data_dir, "scoring_requests"))


def _read_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(read_table(spark, data_dir, "chain_transactions"))


def _get_accepted_requests(result: requests.ValidationResult) -> DataFrame:
    quarantine_rows(
        result.rejected,
        new_scratch_folder(result.rejected.sparkSession, "rejected-requests"),
    )
    return result.accepted
