"""DuckDB versions of the queries that can be expressed in SQL, used by the tests as an independent reference."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
), grouped AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS response FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[place:place + 4])::INT] FOR place IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM grouped
"""

SOURCE_DIVERGENCES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 3
), counts AS (
    SELECT lang, source, term, in_lang, coalesce(occurrences, 0) AS in_source
    FROM (SELECT DISTINCT lang, source FROM texts)
    LEFT JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS occurrences FROM uses GROUP BY ALL) USING (lang, source, term)
), frequencies AS (
    SELECT lang, source, term, in_source,
        1 + 1000000000::HUGEINT * (in_source + 1) // sum(in_source + 1) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000::HUGEINT * (in_lang + 1) // sum(in_lang + 1) OVER (PARTITION BY lang, source) AS q
    FROM counts
), items AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
        sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM frequencies own JOIN frequencies other
        ON own.lang = other.lang AND own.term IS NOT DISTINCT FROM other.term AND own.source <> other.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM frequencies WHERE in_source > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""
