"""Parallel reads of CSV files and JSON arrays across many input splits. All edge-case data is synthetic."""

import csv
import gzip
import io
import json
from random import Random

import pytest

from chainsieve import schemas
from chainsieve.jobs.feature_files import load_features
from chainsieve.operators import lookups
from chainsieve.schemas import LONG, STRING, build_schema
from chainsieve.sources import json_files, json_runs
from chainsieve.sources.csv_files import read_csv, write_csv
from chainsieve.sources.json_files import read_json_arrays
from chainsieve.sources.tables import read_table
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    block,
    get_physical_plan,
    task_count,
    transaction,
)

NOTE = build_schema(key=LONG, **{"the text": STRING, "a.b": STRING})
HEADER = "key,the text,a.b\n"
PLAIN_LINES = "1,plain,line\n" * 300


@pytest.fixture
def split_every(spark):
    """Yield a function that sets the maximum input split size in bytes."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def always_trace(monkeypatch):
    """Force parallel reads of unindented arrays, as on a cluster with many idle cores."""
    monkeypatch.setattr(json_files, "TRACING_COST", 0)


def as_csv(rows, line_end: str) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC).writerows(
        [NOTE.names, *rows]
    )
    return buffer.getvalue().encode()


@pytest.mark.parametrize("broadcast_rows", [100_000, 10])
def test_reads_csv_records_across_split_boundaries(
    spark, tmp_path, split_every, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng, tokens = Random(1), [
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        ",",
        " ",
        "\\",
        "#",
        "é😀",
        "7,x,y\n",
        HEADER,
    ]
    rows = [
        (key, *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in "ab"))
        for key in range(600)
    ]
    # This value spans entire splits and contains lines that look like valid records.
    rows[100] = (100, "\n" + PLAIN_LINES, "")
    (tmp_path / "unix file%.csv").write_bytes(as_csv(rows[:300], "\n") + b"\n")
    (tmp_path / "windows.csv").write_bytes(
        b"\xef\xbb\xbf" + as_csv(rows[300:590], "\r\n")[:-2]
    )
    (tmp_path / "small.csv").write_bytes(as_csv(rows[590:595], "\n"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(as_csv(rows[595:], "\n")))
    split_every(997)
    loaded_df = read_csv(spark, str(tmp_path), NOTE)
    # The result must not depend on the split boundaries of a later scan.
    split_every(50_000)
    assert_same_rows(loaded_df, rows)
    assert task_count(loaded_df) > 1


def test_quotes_in_unquoted_values_parse_consistently_across_split_sizes(
    spark, tmp_path, split_every, as_if_large
):
    rng = Random(3)
    cells = [
        '5" disk',
        'inch"',
        'a""b"',
        '"\n"',
        '",x"',
        '"a\n,b"',
        '"a,\n""\n"',
        '"x,"',
        "plain",
    ]
    lines = [f"{key},{rng.choice(cells)},{rng.choice(cells)}\n" for key in range(900)]
    (tmp_path / "loose.csv").write_text(HEADER + "".join(lines))
    expected = [
        (int(key), *fields) for key, *fields in csv.reader(io.StringIO("".join(lines)))
    ]
    for split_size in (1_000_000, 499):
        split_every(split_size)
        assert_same_rows(read_csv(spark, str(tmp_path), NOTE), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_carriage_return_does_not_end_record(
    spark, tmp_path, split_every, line_end
):
    rows = [(1, "plain", "line")] * 300 + [(2, "x", "y\r3,looks,whole")]
    (tmp_path / "returns.csv").write_bytes(as_csv(rows, line_end))
    split_every(997)
    assert_same_rows(read_csv(spark, str(tmp_path), NOTE), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_without_multiline_values_is_read_without_staging(
    spark, tmp_path, split_every, line_end
):
    rows = [(key, 'a "b", c', "") for key in range(300)]
    (tmp_path / "simple.csv").write_bytes(as_csv(rows, line_end))
    split_every(997)
    loaded_df = read_csv(spark, str(tmp_path), NOTE)
    assert_same_rows(loaded_df, rows)
    assert task_count(loaded_df) > 4 and "Scan parquet" not in get_physical_plan(
        loaded_df
    )


def test_single_feature_csv_is_read_in_parallel_without_data_loss(
    spark, large_dir, output, split_every
):
    features_df = read_table(spark, large_dir, "feature_exports")
    assert features_df.filter(
        "contains(from_address, '\n') OR contains(to_address, '\n')"
    ).count()
    write_csv(features_df.coalesce(1), output)
    split_every(500_000)
    assert task_count(read_csv(spark, output, schemas.FEATURES)) >= 8
    assert_same_rows(
        load_features(spark, output, schemas.FEATURES), features_df, tolerance=0
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            HEADER + PLAIN_LINES + '2,"cut\noff',
            r"line 302 of \S+faulty\.csv is out of place or never closed",
        ),
        (
            HEADER + '2,"a\nb"c,x\n' + PLAIN_LINES + '3,d",x\n',
            r"line 2 of \S+faulty\.csv is out of place",
        ),
        (
            HEADER + '2,"a\nb",c\n' + PLAIN_LINES + "three,a,b\n",
            r"line 304 of \S+faulty\.csv does not fit",
        ),
        (
            HEADER + '2,"a\nb",c,surplus\n' + PLAIN_LINES,
            r"line 2 of \S+faulty\.csv does not fit",
        ),
        (
            'key,a.b,the text\n2,"a\nb",c\n' + PLAIN_LINES,
            r"header does not conform.*faulty\.csv",
        ),
        (
            (HEADER + '2,"a\nb",c\n' + PLAIN_LINES).replace("\n", "\r"),
            r"header does not conform.*faulty\.csv",
        ),
    ],
    ids=[
        "cut off",
        "text after the last quote",
        "wrong type",
        "surplus value",
        "wrong header",
        "no line feeds",
    ],
)
def test_malformed_large_csv_error_includes_file_name(
    spark, tmp_path, split_every, text, complaint
):
    (tmp_path / "faulty.csv").write_text(text)
    split_every(3_000)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), NOTE).collect()


def test_json_arrays_preserve_numeric_precision_in_every_layout(
    spark, tmp_path, split_every, always_trace
):
    rows = make_edge_case_tables()["chain_transactions"] + [
        transaction(value=10**38 - 1, input='},\n  {"hash": "]"')
    ]
    layouts = {
        "two spaces%.json": json.dumps(rows, indent=2),
        "tabs.json": "\n "
        + json.dumps(rows, indent="\t", ensure_ascii=False).replace("\n", "\r\n")
        + "\r\n",
        "trailing.json": json.dumps(rows, indent=4, separators=(", ", ": ")),
        "lines.json": "[\n"
        + ",\n".join(map(json.dumps, rows)).replace(",\n{", ", {", 3)
        + "]",
        "flat.json": json.dumps(
            [row | {"logs": [{"topic": 1}]} for row in rows], indent=0
        ),
        "compact.json": json.dumps(rows),
        "empty.json": "[]",
    }
    for name, text in layouts.items():
        (tmp_path / name).write_bytes(text.encode())
    split_every(30_011)
    loaded_df = read_json_arrays(spark, str(tmp_path), schemas.TRANSACTION)
    assert_same_rows(loaded_df, [row.values() for row in rows] * 6)
    for name in list(layouts)[:6]:
        assert (
            task_count(
                read_json_arrays(spark, str(tmp_path / name), schemas.TRANSACTION)
            )
            > 4
        )


@pytest.mark.parametrize(("chunk_bytes", "broadcast_rows"), [(1, 100_000), (700, 10)])
def test_reads_single_line_array_elements_across_split_boundaries(
    spark, tmp_path, split_every, always_trace, monkeypatch, chunk_bytes, broadcast_rows
):
    monkeypatch.setattr(json_runs, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(2)
    tokens = [*'{}[],"\\ \n', "é😀", '\\"', '"},{"key":7},{']
    rows = [
        (key, *("".join(rng.choices(tokens, k=rng.randrange(8))) for _ in "ab"))
        for key in range(400)
    ]
    # This value spans entire splits and contains text that looks like a sequence of array elements.
    rows[100] = (100, "{},{}," * 1_000, "\\")
    objects = [
        {"nested": [{"key": -1}, [{}, {}]] * (row[0] % 3), **dict(zip(NOTE.names, row))}
        for row in rows
    ]
    (tmp_path / "tight%.json").write_text(
        json.dumps(objects[:200], separators=(",", ":"))
    )
    (tmp_path / "marked.json").write_bytes(
        f" {json.dumps(objects[200:], ensure_ascii=False)}\n".encode("utf-8-sig")
    )
    (tmp_path / "single.json").write_text(json.dumps([objects[100]]))
    (tmp_path / "blank.json").write_text("[" + " " * 5_000 + "]")
    split_every(1_999)
    loaded_df = read_json_arrays(spark, str(tmp_path), NOTE)
    # The result must not depend on the split boundaries of a later scan.
    split_every(50_000)
    assert_same_rows(loaded_df, [*rows, rows[100]])


def test_only_straggler_arrays_are_scanned_for_element_boundaries(
    spark, tmp_path, split_every, monkeypatch
):
    monkeypatch.setattr(
        json_files, "TRACING_COST", spark.sparkContext.defaultParallelism / 2
    )
    for name, count in (("minor.json", 20), ("major.json", 80)):
        (tmp_path / name).write_text(json.dumps([transaction()] * count))
    run_dfs = []
    monkeypatch.setattr(
        json_files,
        "runs_of",
        lambda df: run_dfs.append(json_runs.runs_of(df)) or run_dfs[0],
    )
    split_every(3_000)
    assert read_json_arrays(spark, str(tmp_path), schemas.TRANSACTION).count() == 100
    assert {run.file.rpartition("/")[2] for run in run_dfs[0].collect()} == {
        "major.json"
    }


@pytest.mark.parametrize("indent", [2, None])
def test_splitting_preserves_nested_objects(
    spark, tmp_path, split_every, always_trace, as_if_large, indent
):
    blocks = [
        block(number, [transaction(index) for index in range(number % 7)])
        for number in range(30)
    ]
    (tmp_path / "blocks.json").write_text(json.dumps(blocks, indent=indent))
    split_every(1_009)
    split_df, unsplit_df = (
        read_json_arrays(spark, str(tmp_path), schemas.BLOCK, split)
        for split in (True, False)
    )
    assert_same_rows(split_df, unsplit_df)
    assert task_count(split_df) > 10 and task_count(unsplit_df) == 1


@pytest.mark.parametrize(
    "spoil",
    [
        lambda text: text[: text.rindex("\n  {")],
        lambda text: text[: text.rindex(",\n  {")],
        lambda text: text[: text.rindex("]", 0, -1) + 1],
        lambda text: text.replace("},\n  {", "}\n  {", 1),
        lambda text: text.replace('"number": 9', '"number": "nine"'),
        lambda text: text + "\n" + text,
    ],
    ids=[
        "cut after a comma",
        "cut before a comma",
        "cut after a list",
        "no comma",
        "wrong type",
        "two arrays",
    ],
)
def test_malformed_large_array_error_includes_file_name(
    spark, tmp_path, split_every, spoil
):
    text = json.dumps(
        [block(number, [transaction()]) for number in range(20)], indent=2
    )
    (tmp_path / "faulty.json").write_text(spoil(text))
    split_every(5_000)
    with pytest.raises(Exception, match=r"faulty\.json is"):
        read_json_arrays(spark, str(tmp_path), schemas.BLOCK).count()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda text: text[: text.rindex('{"number"')],
        lambda text: text[: text.rindex("]", 0, -1) + 1],
        lambda text: text.replace('}, {"number": 9', '} {"number": 9'),
        lambda text: text.replace('}, {"number": 9', '},, {"number": 9'),
        lambda text: text[:-1] + ",]",
        lambda text: text.replace('"number": 9', '"number: 9'),
        lambda text: text.replace('"number": 9', '"number": "nine"'),
        lambda text: text + text,
        lambda text: text + "}" + text,
    ],
    ids=[
        "cut after a comma",
        "cut after a list",
        "no comma",
        "two commas",
        "trailing comma",
        "lost quote",
        "wrong type",
        "two arrays",
        "stray brace",
    ],
)
def test_malformed_single_line_array_error_includes_file_name(
    spark, tmp_path, split_every, always_trace, spoil
):
    (tmp_path / "faulty.json").write_text(
        spoil(json.dumps([block(number, [transaction()]) for number in range(20)]))
    )
    split_every(3_000)
    with pytest.raises(Exception, match=r"faulty\.json is"):
        read_json_arrays(spark, str(tmp_path), schemas.BLOCK).count()
