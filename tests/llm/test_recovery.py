"""Test that results are unchanged when all shuffle output is lost mid-stage, simulating executor loss."""

import pytest

import corpus_pipeline
from chainsieve.llm import queries
from tests.faults import (
    any_stage_retried,
    many_partition_session,
    losing_shuffle_output,
)
from tests.support import assert_same_rows

QUERIES = [
    queries.rendezvous_sharding,
    queries.warc_round_trip,
    queries.suffix_array_dedup,
    queries.exact_top_k,
    queries.toxicity_scores,
    queries.language_id,
    queries.source_divergence_audit,
    queries.adaptive_quality_rules,
    queries.importance_resampling,
    queries.soft_membership_mixing,
    queries.ngram_jaccard_join,
    queries.embedding_near_dedup,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    session = many_partition_session(spark)
    data_dir = str(data_root / "sf0.001")
    with losing_shuffle_output(session) as affected_stages:
        recovered_rows = query(session, data_dir).drop("posteriors").collect()
    assert any_stage_retried(session, affected_stages)
    assert_same_rows(
        recovered_rows, query(spark, data_dir).drop("posteriors").collect()
    )
