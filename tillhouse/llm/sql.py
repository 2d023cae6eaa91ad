"""DuckDB equivalents of the queries whose results can be fully expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY payload) AS last_copy
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_copy, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_copy, NULL) AS refers_to, 1 AS n_requests
FROM payloads
"""

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item, size, unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS words
    FROM items WHERE size > 0
), places AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS place,
           unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS words
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM places JOIN windows USING (words))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       (20 * hits.n_hit >= len(words)) IS TRUE AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
