"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _words(pattern: str) -> str:
    lowercased = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, '{pattern}')"


_ALPHANUMERIC_WORDS_SQL = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_WORDS_SQL = _words(r"[^\x20\x09-\x0D]+")


def _ngrams_sql(size: str) -> str:
    """Return a SQL expression listing the n-grams of length ``size`` in ``words``, in order."""
    starts = f"range(1, len(words) - {size} + 2)"
    return f"[array_to_string(words[i:i + {size} - 1], ' ') FOR i IN {starts}]"


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE size > 0),
windows AS (SELECT CAST(item_id AS VARCHAR) AS item_id, unnest({_ngrams_sql("size")}) AS run FROM items),
places AS (
    SELECT doc_id, size, unnest({_ngrams_sql("size")}) AS run,
           unnest(range(len(words) - size + 1)) AS first
    FROM docs, (SELECT DISTINCT size FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
          FROM places JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words, least(len(words), 3) AS size FROM documents),
shingles AS (SELECT DISTINCT doc_id, unnest({_ngrams_sql("size")}) AS shingle FROM docs WHERE size > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS peer, a.n
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, peer, n FROM links
    UNION
    SELECT r.doc_id, l.peer, r.n FROM reached r JOIN links l ON r.peer = l.doc_id)
SELECT doc_id, coalesce(min(n), 0) AS n_shingles, coalesce(min(peer), doc_id) AS component_id
FROM documents LEFT JOIN reached USING (doc_id) GROUP BY doc_id"""

RANKED_SEARCH_SQL = f"""
WITH terms AS (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS_SQL}) AS term FROM documents),
totals AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM terms),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms GROUP BY doc_id, term),
asked AS (SELECT DISTINCT item_id, text, unnest({_ALPHANUMERIC_WORDS_SQL}) AS term FROM benchmark),
impacts AS (
    SELECT item_id, text, doc_id, tf, 10 + 90 * n * n_docs // n_terms AS m,
           CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1))) AS BIGINT) AS w
    FROM asked JOIN postings USING (term), totals),
scores AS (
    SELECT item_id, text, doc_id,
           CAST(sum(w * (1000000000 * tf // (1000 * tf + 8 * m))) AS BIGINT) AS score
    FROM impacts GROUP BY ALL HAVING score > 0)
SELECT item_id, CAST(row_number() OVER best AS INT) AS rank, doc_id, score FROM scores
WINDOW best AS (PARTITION BY item_id, text ORDER BY score DESC, doc_id) QUALIFY rank <= 10"""

WARC_ROUND_TRIP_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, CAST(unhex(sha1(payload)) AS BIT)::TEXT AS bits,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['{ascii_uppercase}234567'[CAST('0b' || bits[i:i + 4] AS INT) + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads"""
