"""Tests for streaming ingestion, archiving and status reporting of landed files."""

import json
import os
from pathlib import Path

import pytest

from chainsieve.cli import main
from chainsieve.schemas import LONG, build_schema
from chainsieve.sources.tables import read_landed, stream_parquet
from chainsieve.streaming.landing_report import list_landed_files
from chainsieve.streaming.runner import UNTIL_CAUGHT_UP, start_foreach_batch
from tests.support import assert_same_rows, values, write_files

NUMBER = build_schema(number=LONG)


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def deliver(spark, landing, output):
    """Return a helper that writes one file per number, restarts the stream and returns the ingested numbers."""

    def ingest(*numbers: int, days_old: int = 0, **options) -> list[int]:
        write_files(
            landing / "node",
            NUMBER,
            *([{"number": number}] for number in numbers),
            days_old=days_old,
        )
        stream = stream_parquet(spark, str(landing), NUMBER, **options)
        ingested = []
        query = start_foreach_batch(
            stream,
            lambda df, _: ingested.extend(values(df, "number")),
            output,
            UNTIL_CAUGHT_UP,
        )
        query.awaitTermination()
        return sorted(ingested)

    return ingest


def test_files_of_any_age_are_ingested_and_left_in_place(spark, deliver, landing):
    assert read_landed(spark, str(landing), NUMBER).isEmpty()
    assert deliver(1, days_old=-365 * 200) == [1]
    assert deliver(2, days_old=365 * 50) == [2]
    assert read_landed(spark, str(landing), NUMBER).count() == 2


def test_files_older_than_max_age_are_ignored(deliver):
    assert deliver(1, max_age_days=30) == [1]
    assert deliver(2, days_old=29, max_age_days=30) == [2]
    assert deliver(3, days_old=31, max_age_days=30) == []


def test_archiving_bounds_landing_file_count_without_data_loss(
    spark, deliver, landing, tmp_path
):
    archive = f"{tmp_path}/landing-archive"
    for start in range(0, 10, 2):
        assert deliver(start, start + 1, days_old=365 * start, archive=archive) == [
            start,
            start + 1,
        ]
        assert len(list(landing.rglob("*.parquet"))) == 2
    assert sorted(values(read_landed(spark, archive, NUMBER), "number")) == list(
        range(8)
    )


def test_failed_batch_files_are_not_archived(spark, deliver, landing, tmp_path, output):
    archive = f"{tmp_path}/archive"
    write_files(landing, NUMBER, [{"number": 1}])
    stream = stream_parquet(spark, str(landing), NUMBER, archive=archive)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        start_foreach_batch(
            stream, lambda *_: 1 / 0, output, UNTIL_CAUGHT_UP
        ).awaitTermination()
    assert deliver(archive=archive) == [1]


def test_rejects_archive_inside_landing_directory(spark, landing):
    with pytest.raises(ValueError, match="read again"):
        stream_parquet(spark, str(landing), NUMBER, archive=f"{landing}/done")


def test_report_tracks_file_status_from_waiting_to_read(spark, tmp_path, output):
    landing = tmp_path / "landing é 100% full"
    write_files(
        landing / "node=1", NUMBER, *([{"number": number}] for number in range(11))
    )
    stream = stream_parquet(spark, str(landing), NUMBER, files_per_batch=1)

    def assert_report(expected: list[tuple]) -> None:
        assert_same_rows(
            list_landed_files(spark, str(landing), output).select("status", "batch_id"),
            expected,
        )

    assert_report([("waiting", None)] * 11)
    # By the tenth batch, Spark has compacted the file source metadata log once.
    with pytest.raises(Exception, match="ZeroDivisionError"):
        start_foreach_batch(
            stream, lambda _, batch_id: 1 / (10 - batch_id), output, UNTIL_CAUGHT_UP
        ).awaitTermination()
    assert_report(
        [*(("read", batch_id) for batch_id in range(10)), ("in_progress", 10)]
    )
    start_foreach_batch(
        stream, lambda *_: None, output, UNTIL_CAUGHT_UP
    ).awaitTermination()
    assert_report([("read", batch_id) for batch_id in range(11)])


def test_report_accepts_archived_files_and_fails_on_lost_files(
    spark, deliver, landing, tmp_path, output, capsys
):
    archive = f"{tmp_path}/archive"
    command = ["landing-report", str(landing), output]

    def read_status_counts() -> dict[str, int]:
        return {
            status: summary["files"]
            for status, summary in json.loads(capsys.readouterr().out).items()
        }

    deliver(1, archive=archive)
    (first,) = landing.rglob("*.parquet")
    deliver(2, archive=archive)
    (second,) = landing.rglob("*.parquet")
    main(command)
    assert read_status_counts() == {"read": 2}

    first.write_bytes(second.read_bytes())
    os.utime(first, (1, 1))
    write_files(landing / "other", NUMBER, [{"number": 3}])
    stream = stream_parquet(spark, str(landing), NUMBER)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        start_foreach_batch(
            stream, lambda *_: 1 / 0, output, UNTIL_CAUGHT_UP
        ).awaitTermination()
    (landing / "other").rename(tmp_path / "mislaid")
    with pytest.raises(SystemExit, match="1"):
        main([*command, "--target", f"{tmp_path}/report"])
    assert read_status_counts() == {"read": 1, "replaced": 1, "vanished": 1}
    assert values(
        spark.read.parquet(f"{tmp_path}/report").filter("status = 'replaced'"), "file"
    ) == [f"file:{first}"]
