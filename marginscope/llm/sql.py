"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM originals
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, size, array_to_string(words[first + 1 : first + size], ' ') AS phrase
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS first FROM items)
), phrases AS (
    SELECT doc, size, first, string_agg(word, ' ') OVER (
               PARTITION BY doc, size ORDER BY first ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS first FROM docs),
         (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc, item_id, unnest(range(first, first + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""
