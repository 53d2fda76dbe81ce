import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chainsieve.llm import queries
from chainsieve.sources.tables import write_parquet
from tests.llm.samples import apply_random_edits, random_text

DOCUMENT = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})


def write_tables(data_dir, texts, labels, extra_columns=()):
    rows = [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in texts
    ]
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENT.names, row, strict=True)) for row in rows], DOCUMENT
    )
    for name in extra_columns:
        docs = docs.append_column(name, pa.repeat(name, len(docs)))
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels, LABEL), data_dir / "labels.parquet")


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    toxic_phrase = " zorgbat zorgbat"
    texts = {
        doc_id: random_text(rng, 150) + toxic_phrase * (doc_id % 5 == 0)
        for doc_id in range(100)
    }
    labels = [
        {"doc_id": doc_id, "quality": 1, "toxic": int(doc_id % 5 == 0)}
        for doc_id in range(80)
    ] + [{"doc_id": None}]
    unique_prefix = random_text(rng, 100) + "|"
    texts |= {
        101: texts[1],
        102: apply_random_edits(rng, texts[2], 1),
        103: unique_prefix + texts[3][:400],
        104: texts[4][:200],
    }
    texts |= {105: None, 106: "", 107: random_text(rng, 30_000)}
    write_tables(
        tmp_path,
        [*texts.items(), (6, texts[6])],
        labels,
        ["score", "kept_bytes", "rate", "token_ids"],
    )

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = write_parquet(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        assert name == "bpe" or docs.dtypes == input_docs.dtypes
        stage_outputs.append(docs.orderBy("doc_id").collect())
    non_toxic_ids, deduped_ids, trimmed_ids, mixed_ids, encoded_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )

    assert non_toxic_ids == sorted(
        [6, *(doc_id for doc_id in texts if doc_id % 5 or doc_id > 100)]
    )
    assert deduped_ids == sorted(set(non_toxic_ids) - {101, 102})
    expected_texts = {
        doc_id: texts[doc_id] for doc_id in deduped_ids if doc_id != 104
    } | {103: unique_prefix}
    assert {row.doc_id: row.text for row in stage_outputs[2]} == expected_texts
    assert all(row.n_chars == len(row.text or "") for row in stage_outputs[2])
    assert (
        set(mixed_ids) < set(trimmed_ids) - {105, 106}
        and 0.5 < len(mixed_ids) / len(trimmed_ids) < 0.85
    )
    assert encoded_ids == mixed_ids == sorted(set(mixed_ids))
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in stage_outputs[4]
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_broadcast_and_shuffle_joins_assign_worst_labels(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(queries, "MAX_BROADCAST_LABELS", broadcast_limit)
    label_rows = [
        (1, 1, 0),
        (1, 0, 1),
        (2, None, 0),
        (3, None, None),
        (9, 1, 1),
        (None, 1, 1),
    ]
    texts = [
        (1, "disputed"),
        (2, None),
        (2, None),
        (3, "undecided"),
        (4, "unlabelled"),
        (None, "no id"),
    ]
    write_tables(
        tmp_path,
        texts,
        [dict(zip(LABEL.names, row, strict=True)) for row in label_rows],
    )
    with queries.labelled_documents(spark, str(tmp_path)) as labelled:
        rows = labelled.select(*LABEL.names).orderBy("doc_id").collect()
    assert rows == [(1, 0, 1), (2, None, 0), (2, None, 0)]
