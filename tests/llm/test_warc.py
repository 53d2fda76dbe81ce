import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as source
from pyspark.sql.functions import col, expr, lit, raise_error, when

from chainsieve.llm import warc
from chainsieve.llm.queries import warc_round_trip
from chainsieve.llm.queries_sql import ARCHIVED_PAGES
from chainsieve.llm.warc_records import MalformedArchiveError, serialize_record
from chainsieve.llm.warc_source import WarcReader
from chainsieve.session import create_small_df

PAGE = "page_id long, url string, html string, payload string"
# Synthetic records that mimic a third-party writer: an older WARC version, a folded header and non-standard casing.
THIRD_PARTY_RECORDS = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
)


def read_locally(path: Path, *filters: source.Filter) -> list[dict]:
    reader = WarcReader({"path": str(path)})
    assert list(reader.pushFilters(list(filters))) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=len,
)
def test_reads_uncompressed_and_gzipped_third_party_archives(tmp_path, content):
    (path := tmp_path / "foreign.warc").write_bytes(content)
    info, response = read_locally(path)
    assert (info["other_headers"], info["payload"]) == (
        [("x-note", "one two")],
        b"info",
    )
    assert (response["payload"], response["date"].isoformat()) == (
        b"body",
        "2020-01-02T03:04:05+00:00",
    )
    assert read_locally(
        path, source.StringStartsWith(("target_uri",), "http://a.")
    ) == [response]
    assert read_locally(path, source.Not(source.In(("target_uri",), ("other",)))) == [
        response
    ]
    assert read_locally(
        path, source.IsNull(("target_uri",)), source.LessThan(("content_length",), 5)
    ) == [info]

    path.write_bytes(content[:-12])
    with pytest.raises(MalformedArchiveError, match="foreign.warc"):
        read_locally(path, source.EqualTo(("record_type",), "warcinfo"))


def test_packs_files_into_partitions_and_skips_in_progress_files(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc": 40,
        "d.warc.gz.open": 10,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        {"path": tmp_path.as_uri(), "partitionBytes": "100"}
    ).partitions()
    assert [[Path(path).name for path in part.value] for part in partitions] == [
        ["a.warc"],
        ["b.warc.gz", "c.warc"],
    ]


def test_filter_pushdown_skips_decoding_excluded_payloads(spark, tmp_path):
    # Deliberately corrupt the end of the payload so that decoding it fails.
    corrupt_record = serialize_record(
        {"WARC-Type": "resource"}, random.Random(1).randbytes(40_000).hex().encode(), 6
    )
    corrupt_record = corrupt_record[:-20_000] + b"\xff" * 20_000
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + serialize_record({"WARC-Type": "metadata"}, b"fine", 6)
    )
    metadata_df = warc.read_warc(spark, str(tmp_path), col("record_type") == "metadata")
    assert [row.payload for row in metadata_df.collect()] == [b"fine"]
    with pytest.raises(PythonException, match="a.warc.gz"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_date_filter_is_pushed_down(spark, tmp_path):
    # Deliberately corrupt the end of the old record's payload so that decoding it fails.
    old = serialize_record(
        {"WARC-Date": "2020-01-02T03:00:00Z"},
        random.Random(1).randbytes(40_000).hex().encode(),
        6,
    )
    new = serialize_record({"WARC-Date": "2020-01-02T03:00:01Z"}, b"new", 6)
    (tmp_path / "a.warc.gz").write_bytes(
        old[:-20_000] + b"\xff" * 20_000 + new + serialize_record({}, b"undated", 6)
    )
    recent_df = warc.read_warc(
        spark, str(tmp_path), expr("date > TIMESTAMP '2020-01-02 03:00:00Z'")
    )
    assert [row.payload for row in recent_df.collect()] == [b"new"]


def test_failed_write_cleans_up_only_its_own_in_progress_files(spark, tmp_path):
    (tmp_path / "other.warc.gz.open").touch()
    payload = when(col("id") < 29_999, lit(b"x" * 200)).otherwise(
        raise_error("stopped")
    )
    with pytest.raises(Exception, match="stopped"):
        warc.write_warc(
            spark.range(0, 30_000, 1, 1).select(payload.alias("payload")), str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["other.warc.gz.open"]


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = warc.read_warc(spark, str(tmp_path)).select("record_type")
    info_df, response_df = (
        records_df.filter(col("record_type") == kind)
        for kind in ("warcinfo", "response")
    )
    assert sorted(row[0] for row in info_df.union(response_df).collect()) == [
        "response",
        "warcinfo",
    ]
    assert len(records_df.collect()) == 2


def test_edge_case_pages_round_trip(spark, output):
    warc_like = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = "<p>" * 2_000_000
    pages = [
        (5, "u", warc_like),
        (3, "u\r\nWARC-Type: forged", warc_like),
        (None, None, warc_like),
    ]
    pages += [
        (1, "u", None),
        (2, "u", ""),
        (8, "u", long_html),
        (8, "u", long_html),
        (9, "u", long_html),
    ]
    pages_df = create_small_df(
        spark, [(*page, "extra") for page in pages], PAGE
    ).coalesce(2)
    warc.write_warc(
        warc.pages_to_warc_records(pages_df, min_revisit_bytes=1), output, fileBytes=600
    )
    records_df = warc.read_warc(spark, output).withColumn(
        "page_id", warc.page_id().cast("long")
    )
    rows = warc.resolve_revisits(records_df, records_df).collect()

    types = {5: "revisit", None: "revisit", 9: "revisit"}
    expected = Counter(
        (page_id, types.get(page_id, "response"), (html or "").encode())
        for page_id, _, html in pages
    )
    assert (
        Counter(
            (row.page_id, row.record_type, bytes((row.original or row).payload))
            for row in rows
        )
        == expected
    )
    for row in rows:
        digest = hashlib.sha1((row.original or row).payload).digest()
        assert row.payload_digest == f"sha1:{base64.b32encode(digest).decode()}"
    assert {row.target_uri for row in rows} == {"u", None, "u%0D%0AWARC-Type: forged"}
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in Path(output).iterdir()
    ]
    assert len(file_contents) > 2 and all(
        content.startswith(b"WARC/1.1\r\n") for content in file_contents
    )


def test_empty_input_writes_empty_archive(spark, output):
    warc.write_warc(
        warc.pages_to_warc_records(create_small_df(spark, [], PAGE)),
        output,
        compression="none",
    )
    assert warc.read_warc(spark, output).collect() == []


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("given")
    pages = connection.sql(
        "FROM given UNION ALL SELECT -page_id - 1, url, if(page_id > 5, html, NULL) FROM given"
    )
    pages.create_view("pages").write_parquet(str(tmp_path / "pages.parquet"))
    expected = connection.sql(ARCHIVED_PAGES).fetchall()
    assert sorted(
        map(tuple, warc_round_trip(spark, str(tmp_path)).collect())
    ) == sorted(expected)
