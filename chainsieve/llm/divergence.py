"""Pairwise term-distribution divergence between the sources of each language, and each source's distinctive terms.

The metric is the chi-square divergence between smoothed term frequencies. Frequencies are fixed-point integers in
parts per billion, so all sums are exact and results do not depend on how the corpus is partitioned.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from chainsieve.llm.term_counts import GROUP_COLUMNS, Tally
from chainsieve.operators.lookups import join_small_lookup
from chainsieve.sources.workspace import materialize, stored

SCALE = 1_000_000_000


def source_divergence(
    docs: DataFrame | Tally,
    *,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    counts_per_shard: int = 200_000,
    sources_per_block: int = 250,
) -> DataFrame:
    """Compute pairwise source divergences and distinctive terms from documents or a precomputed ``Tally``.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary is the ``V`` terms with a document frequency of at least ``min_documents``. In a source
    with ``N`` occurrences of those terms, each has the frequency
    ``p = 1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``. Language-wide frequencies use the same
    formula. Against a reference frequency ``q``, a term contributes ``floor((p - q) ** 2 / q)``.

    * Part ``pair``: the item is another source in the language, and the value sums all contributions against it.
    * Part ``term``: the ``top_terms`` that occur in the source and are overrepresented relative to its language, with
      their contributions.

    Ranks start at 1 per source and part, ordered by descending value and then by item in byte order. A null language,
    source or text is treated as empty. Sources without terms are still compared, and all values are 0 if the
    vocabulary is empty. Duplicate rows are each counted, texts and terms are never truncated, and other columns are
    ignored. Empty input yields empty output.

    Each task processes two blocks of sources at a time, with about ``counts_per_shard`` term counts from each,
    regardless of how many sources and terms a language has. Block and shard sizes do not affect the result.
    """
    term_counts = (
        docs
        if isinstance(docs, Tally)
        else Tally.of(docs, lang_column, source_column, text_column)
    )
    counts = stored(_filter_to_vocabulary(term_counts.terms, min_documents))
    totals = _group_totals(term_counts.sources, counts, smoothing)
    groups = materialize(_assign_blocks(totals, counts_per_shard, sources_per_block))

    observed = join_small_lookup(counts, groups, GROUP_COLUMNS).withColumn(
        "p", _frequency(col("occurrences") + smoothing, "mass")
    )
    unseen = groups.withColumn("p", _frequency(lit(smoothing), "mass"))
    p, q = col("p"), col("q")
    overrepresented = observed.withColumn(
        "q", _frequency(col("lang_occurrences") + smoothing, "lang_mass")
    ).filter(p > q)
    terms = overrepresented.select(
        *GROUP_COLUMNS,
        col("term").alias("item"),
        _integer_divide((p - q) * (p - q), q).alias("value"),
    )
    return _rank_values(_pair_sums(observed, unseen), "pair").union(
        _rank_values(terms, "term").filter(col("rank") <= top_terms)
    )


def _filter_to_vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """Filter counts by document frequency and add language totals. ``stands_for_term`` flags one row per term."""
    term_window = Window.partitionBy("term", "lang")
    with_totals = counts.select(
        *GROUP_COLUMNS,
        "term",
        "occurrences",
        F.sum("occurrences").over(term_window).alias("lang_occurrences"),
        F.sum("documents").over(term_window).alias("lang_documents"),
        (col("source") == F.min("source").over(term_window)).alias("stands_for_term"),
    )
    return with_totals.filter(col("lang_documents") >= min_documents).drop(
        "lang_documents"
    )


def _group_totals(sources: DataFrame, counts: DataFrame, smoothing: int) -> DataFrame:
    """Return each source's number of ``counts`` and smoothed total, with its language's total and vocabulary size."""
    totals = (
        counts.unionByName(sources.select(GROUP_COLUMNS), allowMissingColumns=True)
        .groupBy(GROUP_COLUMNS)
        .agg(
            zeroifnull(F.sum("occurrences")).alias("occurrences"),
            count("occurrences").alias("counts"),
            count_if("stands_for_term").alias("terms"),
        )
    )
    lang_window = Window.partitionBy("lang")
    smoothing_mass = smoothing * F.sum("terms").over(lang_window)
    return totals.select(
        *GROUP_COLUMNS,
        (col("occurrences") + smoothing_mass).alias("mass"),
        (F.sum("occurrences").over(lang_window) + smoothing_mass).alias("lang_mass"),
        F.sum("terms").over(lang_window).alias("vocabulary"),
        "counts",
    )


def _assign_blocks(
    groups: DataFrame, counts_per_shard: int, sources_per_block: int
) -> DataFrame:
    """Assign a language's sources to ``blocks`` round-robin, largest first. The largest block determines ``shards``."""
    lang_window = Window.partitionBy("lang")
    num_blocks = ceil(count("*").over(lang_window) / sources_per_block)
    size_rank = row_number().over(lang_window.orderBy(desc("counts"), "source"))
    assigned = groups.withColumns(
        {"blocks": num_blocks, "block": size_rank % num_blocks}
    )
    sized = assigned.withColumn(
        "counts", F.sum("counts").over(Window.partitionBy("lang", "block"))
    )
    return sized.withColumn(
        "shards", floor(F.max("counts").over(lang_window) / counts_per_shard) + 1
    ).drop("counts")


def _frequency(smoothed_count: Column, mass_column: str) -> Column:
    """Compute the fixed-point frequency, using a decimal since the product overflows 64 bits at counts of 9 billion."""
    return 1 + _integer_divide(
        smoothed_count.cast("decimal(19, 0)") * SCALE, greatest(mass_column, lit(1))
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _pair_sums(observed: DataFrame, unseen: DataFrame) -> DataFrame:
    """Sum pairwise divergences cell by cell, to bound task size for any vocabulary size, source size or source count."""
    entries = observed.withColumn("shard", pmod(xxhash64("term"), col("shards")))
    sources = unseen.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    first_shard_vocab_size = (
        when(col("shard") == 0, col("vocabulary")).otherwise(0).alias("vocabulary")
    )
    cells = _group_by_cell(entries, "term").cogroup(
        _group_by_cell(sources, "block", first_shard_vocab_size)
    )
    partial_sums = cells.applyInArrow(
        _compare_sources, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _group_by_cell(rows: DataFrame, *columns: Column | str) -> GroupedData:
    """Replicate and group rows by cell: one vocabulary shard for one pair of source blocks, including self-pairs."""
    replicated = rows.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    pair_id = least("block", "partner") * col("blocks") + greatest("block", "partner")
    return replicated.select(
        *GROUP_COLUMNS, "shard", pair_id.alias("meeting"), "p", *columns
    ).groupBy("lang", "shard", "meeting")


def _compare_sources(entries: pa.Table, sources: pa.Table) -> pa.Table:
    """Compute one cell's partial sums from unseen-term frequencies in ``sources`` and observed ones in ``entries``.

    Each sum first treats every term as unseen in the source and is then corrected using its entries. The cost thus
    scales with the nonzero counts rather than vocabulary size times source pairs. To count terms unseen in all of
    these sources, only the first shard receives the ``vocabulary`` size and every shard subtracts its observed terms.
    """
    names = sources["source"].combine_chunks()
    unseen_p = sources["p"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    term_idx = terms.indices.to_numpy()
    source_idx = pc.index_in(entries["source"], names).to_numpy()
    p = entries["p"].to_numpy()

    sums = (
        sources["vocabulary"][0].as_py() - len(terms.dictionary)
    ) * _chi_square_term(unseen_p, unseen_p[:, None])
    for ref_idx, ref_sums in enumerate(sums):
        q = np.full(len(terms.dictionary), unseen_p[ref_idx])
        q[term_idx[source_idx == ref_idx]] = p[source_idx == ref_idx]
        unique_q, q_counts = np.unique(q, return_counts=True)
        ref_sums += _chi_square_term(unseen_p[:, None], unique_q) @ q_counts
        np.add.at(
            ref_sums,
            source_idx,
            _chi_square_term(p, q[term_idx])
            - _chi_square_term(unseen_p[source_idx], q[term_idx]),
        )

    block = sources["block"].to_numpy()
    side = block if np.ptp(block) else np.arange(len(names))
    ref_rows, source_rows = np.nonzero(side[:, None] != side)
    pairs = sources.select(GROUP_COLUMNS).take(source_rows)
    return pairs.append_column("item", names.take(ref_rows)).append_column(
        "value", pa.array(sums[ref_rows, source_rows])
    )


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return df.select(
        *GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
