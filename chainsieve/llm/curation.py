"""Curation jobs that read a Parquet corpus and write plain tables to a folder, never overwriting existing output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    avg,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from chainsieve.llm import quantile_sketch
from chainsieve.llm.divergence import source_divergence
from chainsieve.llm.frames import quoted_col
from chainsieve.llm.importance import ImportanceModel, fit_importance, resample
from chainsieve.llm.quality_rules import (
    fit_thresholds,
    apply_thresholds,
    sketch_signals,
)
from chainsieve.llm.term_counts import Tally
from chainsieve.llm.text_measures import add_text_metrics
from chainsieve.session import create_small_df
from chainsieve.sources.tables import write_parquet
from chainsieve.sources.workspace import stored, transient_results

BASE_RULES = "base_rules"
OVERVIEW_TERMS = 10


def filter_quality(
    spark: SparkSession, documents: str, output: str, earlier: str = ""
) -> None:
    """Split a crawl into kept and rejected documents, using thresholds fitted on it and any crawls in --earlier.

    The output sketches include those of the earlier run, so metrics are computed only once per crawl. Kept rows are
    unchanged. Rejected rows are stored as structs with their reasons. The summary counts both per language and source.
    """
    docs = spark.read.parquet(documents).select(
        struct("*").alias("document"), "text", "lang", "source"
    )
    with transient_results(spark):
        metrics = stored(add_text_metrics(docs).drop("text"))
        sketches = sketch_signals(metrics)
        if earlier:
            sketches = sketches.unionByName(spark.read.parquet(f"{earlier}/sketches"))
        merged = write_parquet(
            quantile_sketch.merge(sketches, ["lang", "source", "signal"]),
            f"{output}/sketches",
        )
        thresholds = write_parquet(fit_thresholds(merged), f"{output}/thresholds")

        reasons = array_compact(
            array_prepend("failed_signals", when(col("base_failed"), BASE_RULES))
        )
        evaluated = apply_thresholds(metrics, thresholds).withColumn("reasons", reasons)
        write_parquet(evaluated.filter("kept").select("document.*"), f"{output}/kept")
        write_parquet(
            evaluated.filter("NOT kept").select("document", "reasons"),
            f"{output}/rejected",
        )
        agg_exprs = count("*").alias("documents"), F.sum("n_words").alias("words")
        write_parquet(
            evaluated.groupBy("lang", "source", "kept", "reasons").agg(*agg_exprs),
            f"{output}/summary",
        )


def draw_like_target(
    spark: SparkSession,
    documents: str,
    target: str,
    output: str,
    share: float = 0.1,
    seed: int = 0,
    single_words: bool = False,
    id_column: str = "doc_id",
) -> None:
    """Importance-resample a fraction of the documents to match the target corpus, and write every document's score.

    Sampled rows are unchanged, and duplicates are written only as often as they were sampled. Only scores are sorted,
    and a text is shuffled only if its weight is at least the minimum sampled weight. Also writes the distances from
    the target to the fitted corpus and to the sample, and saves the model for later crawls.
    """
    docs = spark.read.parquet(documents)
    model = fit_importance(
        docs, spark.read.parquet(target), with_pairs=not single_words
    )
    _draw(docs, model, output, share, seed, id_column)
    model.save(spark, f"{output}/model.json")


def draw_with_model(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    share: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
) -> None:
    """Resample a new crawl using the model.json from an earlier run, so that weights are comparable across runs."""
    _draw(
        spark.read.parquet(documents),
        ImportanceModel.load(spark, model),
        output,
        share,
        seed,
        id_column,
    )


def audit_sources(
    spark: SparkSession,
    documents: str,
    output: str,
    min_documents: int = 3,
    terms: int = 200,
    earlier: str = "",
) -> None:
    """Write source divergences per language, plus each source's nearest and farthest peer and distinctive terms.

    The overview has one row per source that has a peer or a distinctive term. Ties between peers use byte order.
    With --earlier, that run's saved term counts are merged in, covering its crawls without rereading their texts.
    """
    term_counts = Tally.of(spark.read.parquet(documents))
    if earlier:
        term_counts = term_counts.merged(Tally.load(spark, f"{earlier}/tally"))
    with transient_results(spark):
        audit = source_divergence(
            term_counts.save(f"{output}/tally"),
            min_documents=min_documents,
            top_terms=terms,
        )
        divergences = write_parquet(audit, f"{output}/divergences")
    is_pair = col("part") == "pair"
    value = col("value")
    item = col("item")
    rank = col("rank")
    top_terms = collect_list(
        when(~is_pair & (rank <= OVERVIEW_TERMS), struct(rank, item))
    )
    overview = divergences.groupBy("lang", "source").agg(
        avg(when(is_pair, value)).alias("mean_divergence"),
        F.min(when(is_pair, struct(value, item)))["item"].alias("nearest"),
        F.min(when(is_pair & (rank == 1), item)).alias("farthest"),
        sort_array(top_terms)["item"].alias("telling_terms"),
    )
    write_parquet(overview, f"{output}/overview")


def _draw(
    docs: DataFrame,
    model: ImportanceModel,
    output: str,
    share: float,
    seed: int,
    id_column: str,
) -> None:
    spark = docs.sparkSession
    wrapped = docs.select(
        struct("*").alias("document"), quoted_col(id_column).alias("doc_id"), "text"
    )
    with transient_results(spark):
        weighted = stored(
            model.weigh(wrapped)
            .drop("text")
            .withColumn("row", monotonically_increasing_id())
        )
        scores = resample(weighted.drop("document"), share, seed=seed)
        write_parquet(scores.drop("row"), f"{output}/scores")

        selected = scores.filter(isnotnull("rank"))
        candidates = weighted.filter(
            col("weight") >= lit(selected.agg(F.min("weight")).first()[0])
        )
        sample = write_parquet(
            candidates.join(selected, "row", "left_semi").select("document.*"),
            f"{output}/drawn",
        )
    stats = sample.count(), model.distance(), model.distance(sample)
    schema = "drawn_documents long, corpus_distance double, drawn_distance double"
    write_parquet(create_small_df(spark, [stats], schema), f"{output}/distances")
