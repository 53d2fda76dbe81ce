"""Tests for JSON and CSV I/O, job output tables and the shared workspace directory."""

import json
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from chainsieve import schemas
from chainsieve.jobs.feature_files import load_features, save_features
from chainsieve.schemas import DATE, LONG, STRING, build_schema
from chainsieve.session import create_small_df
from chainsieve.sources import workspace
from chainsieve.sources.csv_files import read_csv
from chainsieve.sources.json_files import read_json_arrays
from chainsieve.sources.stores import (
    MAX_BUCKETS_PER_APPEND,
    AppendOnlyTable,
    RebuildableTable,
    UpsertedTable,
)
from tests.support import INF, assert_same_rows, collect_rows, task_count, transaction

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
NOTE = build_schema(key=LONG, text=STRING, day=DATE)


def make_notes_df(spark, *rows):
    return create_small_df(spark, rows, NOTE)


def make_failing_notes_df(spark):
    failing_expr = "IF(id = 0, 'lost', raise_error('stopped')) AS text"
    return spark.range(2).selectExpr(
        "id AS key", failing_expr, f"DATE '{MONDAY}' AS day"
    )


def test_json_reader_preserves_precision_and_skips_empty_arrays(spark, tmp_path):
    rows = [
        transaction(value=10**38 - 1, input=""),
        transaction(to_address=None, input="é\n"),
    ]
    (tmp_path / "full.json").write_text(json.dumps(rows, indent=2))
    (tmp_path / "empty.json").write_text("[]")
    assert_same_rows(
        read_json_arrays(spark, str(tmp_path), schemas.TRANSACTION),
        [row.values() for row in rows],
    )


def test_malformed_json_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the JSON.
    (tmp_path / "broken.json").write_text(json.dumps([transaction()])[:-9])
    with pytest.raises(Exception, match=r"broken\.json"):
        read_json_arrays(spark, str(tmp_path), schemas.TRANSACTION).collect()


def test_loads_pandas_feature_files_by_header(spark, tmp_path, caplog):
    csv_text = "risk_score,input_data_length,is_contract_interaction,label\r\ninf,2.5,True,1\r\n-inf,,False,0\r\n"
    (tmp_path / "features.csv").write_bytes(csv_text.encode())
    assert collect_rows(load_features(spark, str(tmp_path))) == [
        (INF, 2.5, True, 1),
        (-INF, None, False, 0),
    ]
    assert "infinite_values in risk_score: 2" in caplog.text


@pytest.mark.parametrize(("compress", "suffix"), [(True, ".gz"), (False, ".csv")])
def test_feature_files_round_trip_edge_case_strings(spark, output, compress, suffix):
    texts = [None, "", '""', " ", "#", "\\", 'a\\"b', "null", "\r", "x\r\ny\n"]
    df = make_notes_df(spark, *((key, text, None) for key, text in enumerate(texts)))
    save_features(df.select("text", "key"), output, compress)
    assert {path.suffix for path in Path(output).glob("part-*")} == {suffix}
    assert_same_rows(
        load_features(spark, output, build_schema(text=STRING, key=LONG)),
        df.select("text", "key"),
    )


@pytest.mark.parametrize("last_text", ['"a, ""b"""', '"a\nb"'])
def test_large_csv_is_read_in_parallel_even_with_multiline_values(
    spark, tmp_path, last_text
):
    (tmp_path / "large.csv").write_text(
        "key,text\n" + f"1,{'x' * 200}\n" * 50_000 + f"2,{last_text}\n"
    )
    df = read_csv(spark, str(tmp_path), build_schema(key=LONG, text=STRING))
    assert task_count(df) > 1
    expected = [(1, "x" * 200, 50_000), (2, last_text[1:-1].replace('""', '"'), 1)]
    assert_same_rows(df.groupBy("key", "text").count(), expected)


def test_rejects_csv_header_that_does_not_match_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), build_schema(a=LONG, b=LONG)).collect()


def test_append_only_table_deduplicates_by_key(spark, output):
    table = AppendOnlyTable(spark, output, NOTE, "day", ["key", "text"], col("key"))
    assert table.read().isEmpty()
    first_batch = [(1, "a", MONDAY), (2, None, None)]
    second_batch = [(2, "", None), (3, "c", TUESDAY)]
    for batch in (first_batch, [], first_batch + second_batch, second_batch):
        table.append(make_notes_df(spark, *batch))
    assert_same_rows(table.read(), first_batch + second_batch)


def append_and_list_scanned_folders(table: AppendOnlyTable, *rows) -> list[str]:
    """Append the rows and return the partition directory of each file scanned for duplicates."""
    paths = []
    table.append(
        make_notes_df(table.spark, *rows),
        on_new=lambda new_df: paths.extend(new_df.inputFiles()),
    )
    return sorted("/".join(Path(path).parts[-3:-1]) for path in paths)


def test_append_scans_only_matching_buckets(spark, output):
    table = AppendOnlyTable(spark, output, NOTE, "day", ["key"], floor(col("key") / 10))
    table.append(
        make_notes_df(
            spark,
            (7, "late", MONDAY),
            (20_000, "punctual", MONDAY),
            (8, "other day", TUESDAY),
        )
    )
    # Copy a bucket to simulate the intervening appends.
    partition_dir = Path(output, f"day={MONDAY}")
    for bucket in range(1, 2_000):
        shutil.copytree(partition_dir / "bucket=0", partition_dir / f"bucket={bucket}")
    assert append_and_list_scanned_folders(table, (20_010, "new", MONDAY)) == []
    batch = (7, "again", MONDAY), (20_000, "again", MONDAY), (20_001, "new", MONDAY)
    assert append_and_list_scanned_folders(table, *batch) == [
        f"day={MONDAY}/bucket={bucket}" for bucket in (0, 2_000)
    ]
    assert_same_rows(
        spark.read.parquet(str(partition_dir / "bucket=2000")),
        [(20_000, "punctual"), (20_001, "new")],
    )


def test_deduplicates_across_backfills_and_micro_batches_ignoring_marker_files(
    spark, output
):
    table = AppendOnlyTable(spark, output, NOTE, "day", ["key"], col("key"))
    rows = [
        (key, "a", (MONDAY, None)[key % 2]) for key in range(2 * MAX_BUCKETS_PER_APPEND)
    ]
    table.append(make_notes_df(spark, *rows[:2], (99, "other day", TUESDAY)))
    for directory in (
        Path(output),
        *Path(output).glob("day=*"),
        *Path(output).glob("day=*/bucket=*"),
    ):
        (directory / "_SUCCESS").touch()
    next(Path(output, f"day={TUESDAY}").rglob("*.parquet")).write_text(
        "Deliberately corrupted, so never to be opened."
    )
    table.append(make_notes_df(spark, *rows[:-1]))
    assert len(table.read().inputFiles()) == 5
    table.append(make_notes_df(spark, *rows[-3:]))
    assert_same_rows(table.read_partitions([MONDAY, None]), rows)


def test_upsert_replaces_by_key_and_tolerates_replays_and_failures(spark, output):
    table = UpsertedTable(spark, output, NOTE, ["key"])
    assert table.read().isEmpty()
    table.upsert(make_notes_df(spark, (1, "a", MONDAY), (2, "b", MONDAY)), 0)
    # Simulate a partial write on the first attempt at this batch.
    table.upsert(make_notes_df(spark, (2, "c", MONDAY)), 1)
    table.upsert(make_notes_df(spark, (2, "c", MONDAY), (3, "d", MONDAY)), 1)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(make_failing_notes_df(spark), 2)
    table.upsert(make_notes_df(spark, (2, None, TUESDAY)), 2)
    table.upsert(make_notes_df(spark, (3, "e", MONDAY)), 10)
    assert_same_rows(
        table.read(), [(1, "a", MONDAY), (2, None, TUESDAY), (3, "e", MONDAY)]
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        table.upsert(make_notes_df(spark), 0)


def test_rebuild_overwrites_partitions_atomically(spark, output):
    table = RebuildableTable(spark, output, NOTE, "day")
    table.replace(
        make_notes_df(
            spark, (1, "a", MONDAY), (1, "a", MONDAY), (2, "b", TUESDAY), (3, "c", None)
        )
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_failing_notes_df(spark))
    table.replace(make_notes_df(spark, (4, "d", TUESDAY)))
    assert_same_rows(
        table.read(),
        [(1, "a", MONDAY), (1, "a", MONDAY), (4, "d", TUESDAY), (3, "c", None)],
    )
    table.replace(make_notes_df(spark), [MONDAY])
    assert_same_rows(table.read(), [(4, "d", TUESDAY), (3, "c", None)])
    assert_same_rows(spark.read.parquet(output), table.read())


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert checkpoint_dir in workspace.new_scratch_folder(spark, "example")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
