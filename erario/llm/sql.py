"""DuckDB reference queries for the reports whose output can be fully expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

REPEATED_PASSAGES_SQL = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    judged AS (
        SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS copied FROM windows),
    covered AS (SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
                FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT DISTINCT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
        WHERE size > 0),
    wanted AS (
        SELECT item_id, hash(words) AS item, size, origin, words[origin:origin + size - 1] AS passage
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS origin FROM items)),
    ahead AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
    offered AS (
        SELECT doc_id, place, words[:size] AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM ahead) WHERE size <= len(words)),
    hits AS (
        SELECT *, place - row_number() OVER (PARTITION BY doc_id, item_id, item, place - origin ORDER BY place) AS run
        FROM offered JOIN wanted USING (passage)),
    measured AS (
        SELECT *, size - 1 + count(*) OVER (PARTITION BY doc_id, item_id, item, place - origin, run) AS length
        FROM hits),
    found AS (
        SELECT doc_id, list_unique(flatten(list(range(place, place + size)))) AS n_hit, max(length) AS longest,
               list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS items
        FROM measured GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, CAST(coalesce(n_hit, 0) AS BIGINT) AS n_hit,
           coalesce(len(items), 0) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           longest IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
    FROM texts LEFT JOIN found USING (doc_id)"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    referred AS (
        SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referred"""
