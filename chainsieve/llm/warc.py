"""Read and write web pages as WARC archives, with payload deduplication."""

import uuid
import weakref
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    format_string,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from chainsieve.llm.frames import quoted_col, ship_library
from chainsieve.llm.warc_source import WarcSource
from chainsieve.operators.lookups import find_hot_keys, salted_left_join
from chainsieve.sources import files
from chainsieve.sources.workspace import materialize

PAGE_ID_HEADER = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_registered_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()


def register_warc(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for the session's Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if spark not in _registered_sessions:
        ship_library(spark)
        spark.dataSource.register(WarcSource)
        _registered_sessions.add(spark)


def read_warc(
    spark: SparkSession, path: str, where: Column | None = None, **options: str | int
) -> DataFrame:
    """Read one archive, or all archives under a directory. A corrupt file fails the read with an error naming it.

    Predicates in ``where`` on header columns, such as ``record_type``, are pushed down and evaluated before a record's
    block is decoded.
    """
    with _warc_source_registered(spark):
        records = (
            spark.read.format("warc")
            .options(**options)
            .load(files.qualify_path(spark, path))
        )
    # Spark 4.1 keeps one set of pushed filters per loaded Python source and would apply the latest to every use of the
    # DataFrame. observe() blocks further pushdown, so the result is safe to reuse with different filters.
    return (records if where is None else records.filter(where)).observe(
        f"warc-{uuid.uuid4().hex}", count(lit(1))
    )


def write_warc(records: DataFrame, folder: str, **options: str | int) -> None:
    """Append records as new files. The input may have any of the columns that ``read_warc`` returns."""
    spark = records.sparkSession
    with _warc_source_registered(spark):
        records.write.format("warc").options(**options).mode("append").save(
            files.qualify_path(spark, folder)
        )


def pages_to_warc_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Convert each page to a WARC record with its UTF-8 HTML as the payload. Null HTML is treated as empty.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the ``response``
    and the others become ``revisit`` records that refer to it. Rows that tie for that id are all responses, and null
    ids sort last. The header for a null id or URL is omitted. Pages are never split across records, other columns are
    dropped, and empty input gives an empty result.
    """
    payload = coalesce(quoted_col(html_column).cast("binary"), lit(b""))
    df = pages.select(
        quoted_col(id_column).alias("id"),
        quoted_col(url_column).alias("url"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, since the SHA-1 used for the payload digest has known collisions.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    eligible = df.filter(length("payload") >= min_revisit_bytes)
    groups = eligible.groupBy("content").agg(
        F.min("id").alias("first"), count("*").alias("n")
    )
    duplicates = materialize(groups.filter("n > 1"))
    df = salted_left_join(
        df, duplicates, ["content"], find_hot_keys(duplicates, ["content"], col("n"))
    )

    is_revisit = col("n").isNotNull() & ~col("id").eqNullSafe(col("first"))
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    other_headers = {
        PAGE_ID_HEADER: col("id").cast("string"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
    }
    return df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("id").alias("record_id"),
        make_valid_utf8("url").alias("target_uri"),
        concat(lit("sha1:"), base32_sha1(col("payload"))).alias("payload_digest"),
        when(is_revisit, _record_id("first")).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        create_map(
            *(
                part
                for name, value in other_headers.items()
                for part in (lit(name), value)
            )
        ).alias("other_headers"),
        format_string(http_headers, length("payload"))
        .cast("binary")
        .alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def resolve_revisits(
    revisits: DataFrame, responses: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``: the given columns of the response that each revisit refers to, or null if it is missing."""
    originals = responses.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    return salted_left_join(
        revisits.drop("original"),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
    )


def page_id() -> Column:
    """Return the page id header written by ``pages_to_warc_records``, as a string."""
    return try_element_at("other_headers", lit(PAGE_ID_HEADER))


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in RFC 4648 Base32, encoding every ten hex digits as eight characters."""

    def hex_to_base32(digest: Column) -> Column:
        return concat(
            *(
                lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            )
        )

    # The one-element array binds the digest to a variable, so that it is computed once.
    digits = transform(array(sha1(data)), hex_to_base32)[0]
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


@contextmanager
def _warc_source_registered(spark: SparkSession) -> Iterator[None]:
    """Register the WARC source and temporarily make ``spark`` the active session.

    Spark resolves Python data sources only in the active session.
    """
    jvm_session_cls = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = jvm_session_cls.getActiveSession()
    jvm_session_cls.setActiveSession(spark._jsparkSession)
    try:
        register_warc(spark)
        yield
    finally:
        if previous_session.isDefined():
            jvm_session_cls.setActiveSession(previous_session.get())
        else:
            jvm_session_cls.clearActiveSession()


def _record_id(id_column: str) -> Column:
    """Build a deterministic UUID from a page's id and content hash, so that a revisit can reference its response."""
    digest = md5(concat_ws(":", col(id_column).cast("string"), F.hex("content")))
    return regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
