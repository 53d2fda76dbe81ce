"""Quality rules with adaptive thresholds per language and source, using only built-in DataFrame functions.

No single cutoff suits both German and English word lengths, or the symbol rates of both a code forum and a newspaper.
Each signal is therefore sketched per language and source, and a document fails if it is an outlier relative to its
group's quartiles. Unlike trimming fixed percentiles, this removes nothing from an entirely clean group.

Sketches are small tables, so those from earlier crawls can be stored and unioned with new ones before ``fit_thresholds``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from chainsieve.llm import quantile_sketch
from chainsieve.llm.frames import unique_column_name, utf8_text_col
from chainsieve.llm.text_measures import add_text_metrics
from chainsieve.operators.lookups import join_small_lookup
from chainsieve.sources.workspace import materialize, stored

# Base rules, applied to every group.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Minimum margin as a fraction of the upper quartile, since random variation grows with a signal's magnitude.
RELATIVE_TOLERANCE = 0.4


class Signal(NamedTuple):
    """A ratio of two counts. Values within ``tolerance`` of a quartile always pass, even in a low-variance group."""

    name: str
    count: str
    per: str
    tolerance: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", tolerance=1.0, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", tolerance=0.1),
    Signal("capitals", "n_capitals", "word_chars", tolerance=0.2),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", tolerance=0.3),
    Signal("repeated_words", "n_repeat_words", "n_words", tolerance=0.2),
)


def filter_documents(docs: DataFrame) -> DataFrame:
    """Fit thresholds on ``docs`` and return the passing rows unchanged. Requires ``text``, ``lang`` and ``source``."""
    metrics_df = stored(
        add_text_metrics(
            docs.select(struct("*").alias("row"), "text", "lang", "source")
        ).drop("text")
    )
    return (
        apply_thresholds(metrics_df, fit_thresholds(sketch_signals(metrics_df)))
        .filter("kept")
        .select("row.*")
    )


def sketch_signals(
    metrics_df: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``signal`` from ``add_text_metrics`` rows that pass the base rules.

    A null language or source is treated as an empty string. Rows are not deduplicated.
    """
    signal_structs = array(
        *(
            struct(lit(signal.name).alias("signal"), signal.value.alias("value"))
            for signal in signals
        )
    )
    values_df = metrics_df.filter(~_fails_base_rules()).select(
        *_group_columns(), inline(signal_structs)
    )
    return quantile_sketch.build_sketch(
        values_df, ["lang", "source", "signal"], col("value")
    )


def fit_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    *,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30
) -> DataFrame:
    """Fit each signal's ``low`` and ``high`` bounds, at least ``iqr_multiplier`` times the IQR beyond the quartiles.

    Each language also gets fallback bounds, with a null ``source``, from the merged sketches of all its sources.
    These apply to sources with fewer than ``min_documents`` documents, whose own quartiles would be unreliable.
    """
    group_keys = ["lang", "source", "signal"]
    signal_name = col("signal")
    rollup_df = sketches.withColumn("source", explode(array("source", lit(None))))
    quartiles = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(rollup_df, group_keys),
        group_keys,
        {"lower": 0.25, "upper": 0.75},
    )

    tolerance = coalesce(
        *(when(signal_name == signal.name, signal.tolerance) for signal in signals)
    )
    margin = greatest(
        iqr_multiplier * (col("upper") - col("lower")),
        RELATIVE_TOLERANCE * col("upper"),
        tolerance,
    )
    is_two_sided = signal_name.isin(
        [signal.name for signal in signals if signal.two_sided]
    )
    thresholds = quartiles.filter(
        col("source").isNull() | (col("count") >= min_documents)
    ).select(
        *group_keys,
        col("count").alias("documents"),
        when(is_two_sided, col("lower") - margin).alias("low"),
        (col("upper") + margin).alias("high"),
    )
    return materialize(thresholds)


def apply_thresholds(
    metrics_df: DataFrame, thresholds: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Add ``base_failed``, ``failed_signals`` (a list of names) and ``kept``, which is true if no check failed.

    Existing columns with these names are overwritten. Bounds are inclusive, and identical rows get identical results.
    Null or empty text fails the base rules, which are the only rules applied to languages without thresholds. Empty
    input returns an empty DataFrame.
    """
    bounds = map_from_entries(collect_list(struct("signal", struct("low", "high"))))
    group_bounds = thresholds.groupBy("lang", "source").agg(bounds.alias("of_source"))
    language_bounds = group_bounds.filter(col("source").isNull()).select(
        "lang", col("of_source").alias("of_language")
    )
    keyed_df = metrics_df.select(struct("*").alias("row"), *_group_columns())
    joined_df = join_small_lookup(
        join_small_lookup(keyed_df, group_bounds, ["lang", "source"]),
        language_bounds,
        ["lang"],
    )
    bounds_column = unique_column_name(metrics_df, "bounds")
    with_bounds_df = joined_df.select(
        "row.*", coalesce("of_source", "of_language").alias(bounds_column)
    )

    def name_if_failed(signal: Signal) -> Column:
        signal_bounds = col(bounds_column)[signal.name]
        return when(
            (signal.value < signal_bounds["low"])
            | (signal.value > signal_bounds["high"]),
            signal.name,
        )

    failed_signals = array_compact(array(*map(name_if_failed, signals)))
    is_valid = ~_fails_base_rules() & (size(failed_signals) == 0)
    return with_bounds_df.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "failed_signals": failed_signals,
            "kept": is_valid,
        }
    ).drop(bounds_column)


def _fails_base_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )


def _group_columns() -> list[Column]:
    return [utf8_text_col(name).alias(name) for name in ("lang", "source")]
