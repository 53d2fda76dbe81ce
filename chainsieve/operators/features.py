"""Per-transaction features: basic attributes, historical context, anomaly ratios and a risk score."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, zeroifnull

from chainsieve import schemas
from chainsieve.functions.numeric import ratio
from chainsieve.functions.packing import pack_columns, unpack_columns
from chainsieve.functions.rules import RISK_RULES, Rule, rule_score
from chainsieve.functions.times import HOUR_SECONDS
from chainsieve.functions.units import to_eth, to_gwei
from chainsieve.operators.lookups import (
    HotKeys,
    find_hot_keys,
    estimate_hot_keys,
    salted_left_join,
    join_small_lookup,
)
from chainsieve.operators.profiles import (
    FEATURE_WINDOW_HOURS,
    History,
    is_contract_call,
    compute_run_metadata,
    summarize_history,
    warn_on_overflow,
)
from chainsieve.session import run_concurrently, create_small_df

SENDER_FEATURES = (
    "sender_total_sent",
    "sender_transaction_count",
    "sender_avg_transaction_value",
    "sender_unique_recipients",
    "sender_account_age_hours",
)
RECEIVER_FEATURES = ("receiver_total_received", "receiver_unique_senders")
ANOMALY_FEATURES = (
    "gas_price_anomaly",
    "transaction_value_anomaly",
    "sender_to_receiver_ratio",
    "transaction_frequency_anomaly",
)
# Network profile columns needed to build features. The average transaction value is only used to compute a ratio.
_NETWORK_STATISTICS = (
    "avg_gas_price",
    "transaction_frequency",
    "contract_interaction_rate",
    "avg_transaction_value",
)
NETWORK_CONTEXT = tuple(f"network_{name}" for name in _NETWORK_STATISTICS)
_IDENTIFIER_FEATURES = {
    "hash": "transaction_hash",
    "from_address": "from_address",
    "to_address": "to_address",
}


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings. Use the same values for training and inference."""

    usd_per_eth: float = 2000.0
    window_hours: float = FEATURE_WINDOW_HOURS
    rules: Sequence[Rule] = RISK_RULES


DEFAULT_SETTINGS = FeatureSettings()


def basic_features(
    transactions: DataFrame,
    keep: Sequence[str] = (),
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the ``keep`` columns followed by row-level transaction features. Nulls are treated as 0 or ''."""
    amount = to_eth(zeroifnull("value"))
    gas_used = zeroifnull("gas_used").cast("double")
    return transactions.select(
        *keep,
        _fill_null_identifier(transactions, "hash").alias("transaction_hash"),
        _fill_null_identifier(transactions, "from_address").alias("from_address"),
        _fill_null_identifier(transactions, "to_address").alias("to_address"),
        amount.alias("transaction_amount"),
        to_gwei(zeroifnull("gas_price")).alias("gas_price"),
        gas_used.alias("gas_used"),
        zeroifnull("timestamp").cast("double").alias("block_time"),
        is_contract_call(col("input")).alias("is_contract_interaction"),
        zeroifnull(length("input")).cast("bigint").alias("input_data_length"),
        ratio(amount, gas_used, 0.0).alias("gas_efficiency"),
        (amount * settings.usd_per_eth).alias("value_usd"),
    )


def with_sender_features(
    rows: DataFrame, history: History, busy: HotKeys | None = None
) -> DataFrame:
    """Add the sender's outgoing activity features from ``history``, defaulting to 0 for unknown senders."""
    age_hours = (
        col("last_transaction_time") - col("first_transaction_time")
    ) / HOUR_SECONDS
    senders = history.addresses.filter(col("transaction_count") > 0).select(
        *history.by,
        col("address").alias("from_address"),
        col("total_sent").alias("sender_total_sent"),
        col("transaction_count").alias("sender_transaction_count"),
        col("avg_transaction_value").alias("sender_avg_transaction_value"),
        col("unique_recipients_count").alias("sender_unique_recipients"),
        age_hours.alias("sender_account_age_hours"),
    )
    return salted_left_join(rows, senders, ["from_address", *history.by], busy).fillna(
        0, list(SENDER_FEATURES)
    )


def with_receiver_features(
    rows: DataFrame, history: History, busy: HotKeys | None = None
) -> DataFrame:
    """Add the receiver's incoming activity features from ``history``, defaulting to 0 for unknown receivers."""
    receivers = history.addresses.filter(col("unique_senders_count") > 0).select(
        *history.by,
        col("address").alias("to_address"),
        col("total_received").alias("receiver_total_received"),
        col("unique_senders_count").alias("receiver_unique_senders"),
    )
    return salted_left_join(rows, receivers, ["to_address", *history.by], busy).fillna(
        0, list(RECEIVER_FEATURES)
    )


def with_network_context(rows: DataFrame, history: History) -> DataFrame:
    """Add network statistics from ``history`` to every row, defaulting to 0 if the history is empty."""
    network_df = history.network.select(*history.by, *_NETWORK_STATISTICS).toDF(
        *history.by, *NETWORK_CONTEXT
    )
    if history.by:
        return join_small_lookup(rows, network_df, history.by).fillna(
            0, list(NETWORK_CONTEXT)
        )
    statistics = network_df.first()
    return rows.withColumns(
        {name: lit(statistics[name] if statistics else 0.0) for name in NETWORK_CONTEXT}
    )


def with_anomaly_ratios(
    rows: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add features comparing each transaction with its historical context, using neutral values if it has none."""
    sender_frequency = col("sender_transaction_count") / settings.window_hours
    ratios = (
        ratio(col("gas_price"), col("network_avg_gas_price"), 1.0),
        ratio(col("transaction_amount"), col("network_avg_transaction_value"), 1.0),
        ratio(col("sender_total_sent"), col("receiver_total_received"), 0.0),
        sender_frequency - col("network_transaction_frequency"),
    )
    return rows.withColumns(dict(zip(ANOMALY_FEATURES, ratios, strict=True)))


def fraud_features(
    transactions: DataFrame,
    by: Sequence[str] = (),
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one feature row per transaction, using all transactions in its ``by`` group as history.

    The history includes the row itself and later rows. Use ``trailing_address_features`` to avoid look-ahead.
    """
    return _build_features_from_own_history(
        transactions,
        summarize_history(transactions, by, settings.window_hours),
        settings,
    )


def build_features_and_metadata(
    transactions: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, dict]:
    """Return the ``fraud_features`` and ``compute_run_metadata`` results for non-empty input, using shared profiles.

    Identifiers make up most of the data shuffled by the profiles and joins, so they are packed during processing.
    Identifiers that are already packed in the input stay packed in the output.
    """
    string_id_cols = [
        name for name in _IDENTIFIER_FEATURES if (name, "string") in transactions.dtypes
    ]
    packed_df = pack_columns(transactions, string_id_cols)

    def build_profiles() -> tuple[History, int]:
        profiles = summarize_history(packed_df, window_hours=settings.window_hours)
        return profiles, profiles.addresses.count()

    metadata_df = compute_run_metadata(
        packed_df, window_hours=settings.window_hours, strict=False
    ).drop("address_count")
    (history, address_count), metadata = run_concurrently(
        transactions.sparkSession, build_profiles, metadata_df.first
    )
    warn_on_overflow(metadata)
    # Reuse the network statistics in the metadata to avoid aggregating them from the profiles.
    network_df = create_small_df(
        transactions.sparkSession, [metadata], metadata_df.schema
    )
    scored_df = _build_features_from_own_history(
        packed_df, replace(history, network=network_df), settings
    )
    features = unpack_columns(
        scored_df, [_IDENTIFIER_FEATURES[name] for name in string_id_cols]
    )
    return features, metadata.asDict() | {"address_count": address_count}


def features_from_history(
    transactions: DataFrame,
    history: History | None,
    keep: Sequence[str] = (),
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one feature row per new transaction from an optional existing history, without updating that history."""
    if history is None:
        return context_free_features(transactions, keep, settings)
    hot_senders, hot_receivers = (
        estimate_hot_keys(transactions, [address_col, *history.by])
        for address_col in ("from_address", "to_address")
    )
    return _build_context_features(
        transactions,
        history,
        [*history.by, *keep],
        settings,
        hot_senders,
        hot_receivers,
    )


def context_free_features(
    transactions: DataFrame,
    keep: Sequence[str] = (),
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one feature row per transaction without history. Needs no shuffle, so it is suitable for streaming."""
    defaults = {
        name: lit(0).cast(schemas.FEATURES[name].dataType)
        for name in SENDER_FEATURES + RECEIVER_FEATURES
    }
    defaults |= dict.fromkeys(NETWORK_CONTEXT, lit(0.0))
    return _score_and_select_features(
        basic_features(transactions, keep, settings).withColumns(defaults),
        keep,
        settings,
    )


def _fill_null_identifier(rows: DataFrame, id_col: str) -> Column:
    """Replace null identifiers with an empty string, or with empty bytes if the column is packed."""
    return coalesce(id_col, lit(b"" if (id_col, "binary") in rows.dtypes else ""))


def _build_features_from_own_history(
    transactions: DataFrame, history: History, settings: FeatureSettings
) -> DataFrame:
    """Build features from a history of these same transactions, reusing its counts to find hot addresses."""
    hot_senders, hot_receivers = (
        find_hot_keys(history.addresses, ["address", *history.by], col(count_col))
        for count_col in ("transaction_count", "received_transactions")
    )
    return _build_context_features(
        transactions, history, history.by, settings, hot_senders, hot_receivers
    )


def _build_context_features(
    transactions: DataFrame,
    history: History,
    keep: Sequence[str],
    settings: FeatureSettings,
    hot_senders: HotKeys,
    hot_receivers: HotKeys,
) -> DataFrame:
    return (
        basic_features(transactions, keep, settings)
        .transform(with_sender_features, history, hot_senders)
        .transform(with_receiver_features, history, hot_receivers)
        .transform(with_network_context, history)
        .transform(_score_and_select_features, keep, settings)
    )


def _score_and_select_features(
    rows: DataFrame, keep: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    scored_df = with_anomaly_ratios(rows, settings).withColumn(
        "risk_score", rule_score(settings.rules)
    )
    return scored_df.select(*keep, *schemas.FEATURES.names)
