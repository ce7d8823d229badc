"""Brute-force DuckDB reference queries for the corpus jobs whose full output can be expressed in SQL."""

# Base32-encode the digest: every five hex digits map to four base32 characters.
WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, 1 + 5 * (n // 4), 5))::INT >> (15 - 5 * (n % 4))) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""

# Enumerate every 400-byte substring in hex. Split texts into overlapping chunks first, as substr scans from the start.
REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, strlen(coalesce(text, '')) AS n_bytes, hex(encode(text)) AS digits,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT text_no, md5_number(string_agg(word, ' ') OVER ahead) AS digest
    FROM (SELECT text_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING)
    QUALIFY count(*) OVER ahead = 51
), sharing AS (
    SELECT text_no FROM runs QUALIFY min(text_no) OVER (PARTITION BY digest) < max(text_no) OVER (PARTITION BY digest)
), stretches AS MATERIALIZED (
    SELECT text_no, first, substr(digits, 2 * first + 1, 1600) AS digits
    FROM (SELECT text_no, digits, unnest(range(0, n_bytes, 400)) AS first FROM texts)
), strings AS (
    SELECT text_no, first + shift AS place, substr(digits, 2 * shift + 1, 800) AS digits
    FROM (SELECT *, unnest(range(least(400, strlen(digits) // 2))) AS shift FROM stretches)
), starts AS (
    SELECT text_no, place, byte, is_whole AND count(*) OVER (PARTITION BY digest) > 1 AS repeats
    FROM (
        SELECT text_no, place, digits[:2] AS byte, strlen(digits) = 800 AS is_whole, md5_number(digits) AS digest
        FROM strings
    )
), bytes AS (
    SELECT text_no, place, byte,
           bool_or(repeats) OVER (in_text ROWS 399 PRECEDING) AS removed,
           repeats AND count_if(repeats) OVER (in_text ROWS 400 PRECEDING) = 1 AS opens
    FROM starts WINDOW in_text AS (PARTITION BY text_no ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256,
       n_removed > 0 OR text_no IN (FROM sharing) AS has_repeat
FROM texts LEFT JOIN bytes USING (text_no)
GROUP BY text_no, doc_id, n_bytes
"""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TERMS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')"

# Enumerate every document n-gram that has the same length as some benchmark window.
BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, {_WORDS} AS words FROM documents
), windows AS MATERIALIZED (
    SELECT item_id::VARCHAR AS item_id, size, words[first + 1 : first + size] AS run
    FROM (
        SELECT *, unnest(range(len(words) - size + 1)) AS first
        FROM (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark) WHERE size > 0
    )
), runs AS (
    SELECT text_no, place, size, ahead[:size] AS run
    FROM (
        SELECT text_no, place, list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT text_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
        WINDOW in_text AS (PARTITION BY text_no ORDER BY place)
    ), (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT text_no, item_id, unnest(range(place, place + size)) AS word FROM runs JOIN windows USING (size, run)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT text_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (text_no)
GROUP BY text_no, doc_id, n_words
"""

# Enumerate every retained term for every group, then self-join to compare every pair of groups.
SOURCE_DIVERGENCE = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           {_TERMS} AS terms
    FROM documents
), uses AS MATERIALIZED (
    SELECT text_no, lang, source, unnest(terms) AS term FROM texts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT text_no) >= 3
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM (
        SELECT lang, source, term, count(text_no)::HUGEINT AS n
        FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
    )
), overall AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
    FROM shares GROUP BY lang, term
), gaps AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS gap
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(gap, 0) AS gap
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN gaps USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares JOIN overall USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, gap::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY gap DESC, encode(item)))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""
