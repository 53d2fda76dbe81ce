"""Parallel record boundary detection for CSV files with multiline values.

A task that starts mid-file cannot tell whether it is inside a quoted value, so it evaluates each line for both
initial states: from outside quotes the line may *open* a value, and from inside it may *close* one. A whole input
split opens or closes in the same way, so a running parity over a file's splits gives each split's actual initial
state. Only lines between an opening quote and its closing quote are then merged; every other line is already a record.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    format_string,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    sequence,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from chainsieve.operators.lookups import join_small_lookup
from chainsieve.sources.large_files import file_uri
from chainsieve.sources.workspace import stored

# A quote is special only at the start of a value. Inside an unquoted value it is a literal character.
_QUOTED = r'(?:"[^"]*+")*+'
_VALUE = rf'{_QUOTED}(?:[^",\n][^,\n]*+)?+'
_OPENS_QUOTE = rf'\A(?:{_VALUE},)*+{_QUOTED}"[^"]*+\z'
_CLOSES_QUOTE = rf'\A[^"]*+"{_QUOTED}(?:,{_VALUE})*+\r?\z'
_RECORD = rf"\A{_VALUE}(?:,{_VALUE})*+\z"
_SPLIT_KEYS = ["file", "split"]


def has_quoted_break(line: Column) -> Column:
    """Check if the line ends inside quotes or has a quoted carriage return, which line readers also split on."""
    return line.contains('"') & exists(
        split(line, "\r"), lambda segment: segment.rlike(_OPENS_QUOTE)
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble a text scan into records, returning each one's ``file``, zero-based starting ``line`` and ``text``.

    A multiline value that is unterminated or has text after its closing quote fails the job with the file and line.
    """
    numbered_df = _number_lines(lines)
    tagged_df = join_small_lookup(
        numbered_df.select("file", "line", "text"),
        _find_multiline_record_lines(numbered_df),
        ["file", "line"],
    )
    text = array_join(sort_array(collect_list(struct("line", "text")))["text"], "\n")
    multiline_df = (
        tagged_df.filter(isnotnull("first"))
        .groupBy("file", "first")
        .agg(text.alias("text"))
    )
    validated_df = multiline_df.filter(
        when(col("text").rlike(_RECORD), True).otherwise(
            _raise_malformed_record_error()
        )
    )
    return tagged_df.filter(isnull("first")).drop("first").union(validated_df)


def _number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines within each file and flag whether each ``opens`` or ``closes`` a quoted value."""
    text = col("value")
    # Materialize the scan, since a rescan may use different split boundaries, e.g. if the executor count changes.
    scanned_df = stored(
        lines.select(
            file_uri().alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            (text.contains('"') & text.rlike(_OPENS_QUOTE)).alias("opens"),
            (text.contains('"') & text.rlike(_CLOSES_QUOTE)).alias("closes"),
            text.alias("text"),
        )
    )
    splits = scanned_df.groupBy(_SPLIT_KEYS).agg(
        F.min("place").alias("first_place"), count("*").alias("lines")
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select(
        *_SPLIT_KEYS,
        (zeroifnull(F.sum("lines").over(preceding_window)) - col("first_place")).alias(
            "shift"
        ),
    )
    return join_small_lookup(scanned_df, offsets, _SPLIT_KEYS).withColumn(
        "line", col("place") + col("shift")
    )


def _find_multiline_record_lines(numbered_df: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to that record's ``first`` line.

    Quote transitions are paired within each split. Only unmatched ones, at most two per split, are paired file-wide.
    """
    split_window, file_window = (
        Window.partitionBy(keys).orderBy("line") for keys in (_SPLIT_KEYS, ["file"])
    )
    enters_quotes = col("leads_in")
    last_line = col("last")
    matching_line = when(enters_quotes, lead("line").over(split_window)).otherwise(
        lag("line").over(split_window)
    )
    transitions = _find_quote_transitions(numbered_df).withColumn("last", matching_line)
    unmatched_df = transitions.filter(last_line.isNull()).withColumn(
        "last", lead("line").over(file_window)
    )
    spans = (
        transitions.filter(last_line.isNotNull())
        .union(unmatched_df)
        .filter(enters_quotes)
        .withColumnRenamed("line", "first")
    )
    line_numbers = when(last_line.isNotNull(), sequence("first", last_line)).otherwise(
        _raise_malformed_record_error()
    )
    return spans.select("file", explode(line_numbers).alias("line"), "first")


def _find_quote_transitions(numbered_df: DataFrame) -> DataFrame:
    """Return the lines where the quote state changes. ``leads_in`` marks those that enter a quoted value."""
    split_window = Window.partitionBy(_SPLIT_KEYS).orderBy("line")
    file_window = Window.partitionBy("file").orderBy("split")
    candidate_states = numbered_df.filter("opens OR closes").select(
        *_SPLIT_KEYS,
        "line",
        _ends_inside_quotes(split_window, starts_within=False).alias("from_outside"),
        _ends_inside_quotes(split_window, starts_within=True).alias("from_within"),
    )
    splits = candidate_states.groupBy(_SPLIT_KEYS).agg(
        max_by("from_outside", "line").alias("opens"),
        (~max_by("from_within", "line")).alias("closes"),
    )
    initial_state = lag(
        _ends_inside_quotes(file_window, starts_within=False), default=False
    ).over(file_window)
    resolved_df = candidate_states.join(
        splits.select(*_SPLIT_KEYS, initial_state.alias("starts_within")), _SPLIT_KEYS
    )

    state_after = when(col("starts_within"), col("from_within")).otherwise(
        col("from_outside")
    )
    state_before = coalesce(lag(state_after).over(split_window), "starts_within")
    return resolved_df.select(
        *_SPLIT_KEYS,
        "line",
        state_after.alias("leads_in"),
        (state_before != state_after).alias("turns"),
    ).filter("turns")


def _ends_inside_quotes(window: WindowSpec, starts_within: bool) -> Column:
    """Return whether each row ends inside a quoted value.

    A row that both opens and closes toggles the state. A row that does only one sets it regardless of prior state.
    """
    opens, closes = col("opens"), col("closes")
    toggle_count = count_if(opens & closes).over(window)
    last_reset = last(
        when(opens != closes, opens.cast("int") + toggle_count), ignorenulls=True
    ).over(window)
    return (coalesce(last_reset, lit(int(starts_within))) + toggle_count) % 2 == 1


def _raise_malformed_record_error() -> Column:
    error_template = "A quote in line %d of %s is out of place or never closed"
    return raise_error(format_string(error_template, col("first") + 1, "file"))
