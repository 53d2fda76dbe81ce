"""Counts that tell prose from menus, spam and boilerplate, in DataFrame functions alone."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chainsieve.llm.frames import utf8_text_col, with_struct_fields

WINDOW_WORDS = 8

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"


def add_text_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add these counts of each whole text, without a shuffle. They replace columns of the same names.

    * ``n_words`` between ASCII white space, and their code points, ``word_chars``.
    * ``n_symbols``, the characters of ``#*$%&|<>``, and ``n_capitals``.
    * ``n_lines`` that hold a word, and ``n_dup_lines``: those of them that equal an earlier one.
    * ``n_repeat_words``: those in a run of ``WINDOW_WORDS`` that the text holds twice or more, the first included.

    All are 0 for a null, empty or blank text.
    """
    text = utf8_text_col(text_column)

    def counts(words: Column, lines: Column) -> Column:
        by_name = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_capitals": regexp_count(text, lit(_CAPITAL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in by_name.items())
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    pieces = struct(
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        worded_lines.alias("lines"),
    )
    return with_struct_fields(
        docs, _bind_once(pieces, lambda cut: counts(cut["words"], cut["lines"]))
    )


def _count_repeated_words(words: Column) -> Column:
    """Most texts repeat no window, which their hashes prove. Only in the others are windows compared as text."""
    window_count = size(words) - WINDOW_WORDS + 1
    starts = sequence(lit(1), window_count)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def window_at(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    repeated = _bind_once(sort_array(transform(starts, window_at)), _find_repeat_starts)
    all_differ = (window_count < 2) | (size(array_distinct(hashes)) == window_count)
    return when(all_differ, 0).otherwise(_bind_once(repeated, _count_covered_words))


def _find_repeat_starts(ordered: Column) -> Column:
    """From windows sorted by their text, where those start that equal a neighbour, in rising order."""

    def has_twin(window: Column, place: Column) -> Column:
        return window["text"].isin(
            get(ordered, place - 1)["text"], get(ordered, place + 1)["text"]
        )

    return sort_array(F.filter(ordered, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words by which it reaches beyond the one before."""
    added = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(added, lit(0), lambda total, words: total + words)


def _bind_once(value: Column, compute: Callable[[Column], Column]) -> Column:
    """``compute(value)`` with the value worked out once, and not anew for each array element that refers to it."""
    return transform(array(value), compute)[0]
