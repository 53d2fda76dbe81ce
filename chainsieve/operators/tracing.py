"""Trace logged predictions to their source transactions and models to find gaps in lineage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    bool_or,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    rint,
    struct,
    when,
)

from chainsieve.functions.numeric import is_finite
from chainsieve.functions.units import to_eth, to_gwei
from chainsieve.operators.lookups import (
    estimate_hot_keys,
    salted_left_join,
    join_small_lookup,
)
from chainsieve.operators.validation import validate_rows, filter_valid_rows

# Logged amounts are rounded, so they are matched to transactions within these absolute tolerances.
ETH_TOLERANCE = 0.000001
GWEI_TOLERANCE = 0.01

_EXACT_MATCH_COLUMNS = [
    "transaction_hash",
    "from_address",
    "to_address",
    "block_number",
    "gas_used",
]
_MATCH_COLUMNS = [*_EXACT_MATCH_COLUMNS, "value_eth", "gas_price"]


def trace_predictions(
    log: DataFrame, transactions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add the lineage columns from ``with_source_status`` and ``with_model_status`` to every log row."""
    return with_model_status(with_source_status(log, transactions), registry, log)


def with_source_status(log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``source_status`` by comparing each log row with the collected transactions that share its hash.

    The status is ``missing`` if there are none, ``invalid`` if none is valid, ``traced`` if a valid one matches on
    addresses, block, gas and amounts, and ``differs`` otherwise. Null and NaN values never match.
    """
    by_hash = validate_rows(transactions).groupBy(col("hash").alias("transaction_hash"))
    with_validity = salted_left_join(
        log, by_hash.agg(bool_or("is_valid").alias("any_valid")), ["transaction_hash"]
    )
    matches = _match_logged_transactions(log, transactions).withColumn(
        "agrees", lit(True)
    )
    joined = salted_left_join(
        with_validity, matches, _MATCH_COLUMNS, estimate_hot_keys(log, _MATCH_COLUMNS)
    )
    fallback = (
        when(isnull("any_valid"), "missing")
        .when(col("any_valid"), "differs")
        .otherwise("invalid")
    )
    status = when(col("agrees"), "traced").otherwise(fallback)
    return joined.withColumn("source_status", status).drop("any_valid", "agrees")


def with_model_status(
    predictions: DataFrame, registry: DataFrame, log: DataFrame
) -> DataFrame:
    """Add ``algorithm``, ``newest_version`` as of prediction time, and ``model_status`` to rows from ``log``.

    The status is ``unregistered``, ``premature`` (model trained after the prediction), ``newest`` or ``superseded``.
    """
    models = registry.select(
        col("version").alias("model_version"), "algorithm", "training_date"
    )
    dated = join_small_lookup(predictions, models, ["model_version"]).withColumn(
        "day", col("timestamp").cast("date")
    )
    available_models = F.filter(
        "contenders", lambda model: model["training_date"] <= col("timestamp")
    )
    status = (
        when(isnull("training_date"), "unregistered")
        .when(col("training_date") > col("timestamp"), "premature")
        .when(col("model_version") == col("newest_version"), "newest")
        .otherwise("superseded")
    )
    return (
        join_small_lookup(dated, _get_candidate_models_by_day(registry, log), ["day"])
        .withColumn("newest_version", array_max(available_models)["version"])
        .withColumn("model_status", status)
        .drop("training_date", "day", "contenders")
    )


def _match_logged_transactions(log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the distinct logged transactions that match a valid source transaction.

    Both sides are deduplicated and the join key includes an amount bucket, which keeps the join cheap for hot hashes.
    """
    logged = (
        log.select(_MATCH_COLUMNS)
        .filter(is_finite(col("value_eth")) & is_finite(col("gas_price")))
        .distinct()
    )
    sources = filter_valid_rows(transactions).select(
        col("hash").alias("transaction_hash"),
        "from_address",
        "to_address",
        "block_number",
        col("gas_used").cast("double"),
        to_eth(col("value")).alias("eth"),
        to_gwei(col("gas_price")).alias("gwei"),
    )
    buckets = array_distinct(
        array(
            *(_amount_bucket(col("eth") + offset * ETH_TOLERANCE) for offset in (-2, 2))
        )
    )
    bucketed = sources.distinct().withColumn("band", explode(buckets))
    join_conditions = [
        *(
            col(f"claim.{name}") == col(f"source.{name}")
            for name in _EXACT_MATCH_COLUMNS
        ),
        _amount_bucket(col("value_eth")) == col("band"),
        F.abs(col("eth") - col("value_eth")) <= ETH_TOLERANCE,
        F.abs(col("gwei") - col("gas_price")) <= GWEI_TOLERANCE,
    ]
    return logged.alias("claim").join(
        bucketed.alias("source"), join_conditions, "left_semi"
    )


def _amount_bucket(eth: Column) -> Column:
    return rint(eth / (1_000 * ETH_TOLERANCE))


def _get_candidate_models_by_day(registry: DataFrame, log: DataFrame) -> DataFrame:
    """Return each day's candidates for latest model: the last one trained before that day and any trained on it."""
    model = struct("training_date", "version").alias("model")
    trained_models = registry.select(
        col("training_date").cast("date").alias("day"), model
    )
    log_days = log.select(col("timestamp").cast("date").alias("day")).distinct()
    by_day = trained_models.unionByName(log_days, allowMissingColumns=True).groupBy(
        "day"
    )
    daily_models = by_day.agg(collect_list("model").alias("new"))
    previous_latest = F.max(array_max("new")).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_models.select(
        "day", array_append("new", previous_latest).alias("contenders")
    )
