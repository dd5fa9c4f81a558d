"""DuckDB reference queries that the tests use to validate the corpus queries."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM originals
"""

# CRC-32 of the document id as a string, computed bitwise with the reflected polynomial 0xEDB88320.
_ID_CHECKSUM = """
    xor(4294967295, list_reduce(
        flatten([[(ascii(digit) >> shift & 1)::BIGINT FOR shift IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
        lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384),
        4294967295))"""

UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, {_ID_CHECKSUM} % 7 != 2 AS training,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE training GROUP BY token),
totals AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
"""
