"""DuckDB queries for the corpus reports. They enumerate every window and pair, so they only suit small tables."""

from string import ascii_lowercase, ascii_uppercase

_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = (
    f"translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD = r"[^\x20\x09-\x0D]+"
_FOLDED_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _build_words_sql(
    table: str, key_col: str, text_expr: str, pattern: str, ngram_size: int
) -> str:
    """Build a query that returns one row per ``word``.

    Each row has the word's 1-based position (``place``), its text's ``n_words``, and the list of up to ``ngram_size``
    words starting at that position (``ahead``).
    """
    return f"""
    SELECT *, list(word) OVER (
        PARTITION BY {key_col}, row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS ahead
    FROM (
        SELECT {key_col}, row_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT {key_col}, row_number() OVER () AS row_id, regexp_extract_all({text_expr}, '{pattern}') AS words
              FROM {table}))"""


REPEATED_BYTES_SQL = f"""
WITH places AS (
    SELECT doc_id, body, unnest(range(1, octet_length(body) + 1)) AS place
    FROM (SELECT doc_id, encode({_TEXT_SQL}) AS body FROM documents)
), windows AS (
    SELECT doc_id, place, hex(body[place:place]) AS byte, md5_number(body[place:place + 199]) AS passage,
        place + 199 <= octet_length(body) AS whole
    FROM places
), starts AS (
    SELECT *, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM starts
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

COPIED_PASSAGES_SQL = f"""
WITH starts AS (
    SELECT doc_id, place, word, len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS copied
    FROM ({_build_words_sql("documents", "doc_id", _TEXT_SQL, _WORD, 13)})
), covered AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

CONTAMINATION_SQL = f"""
WITH windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, len(ahead) AS size, ahead AS passage
    FROM ({_build_words_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _FOLDED_WORD, 10)})
    WHERE len(ahead) = least(n_words, 10)
), passages AS (
    SELECT doc_id, place, ahead[1:size] AS passage
    FROM ({_build_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _FOLDED_WORD, 10)})
    JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_FOLDED_WORD}')) AS n_words FROM documents)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, ahead AS shingle
          FROM ({_build_words_sql("documents", "doc_id", f"lower({_TEXT_SQL})", _WORD, 5)})
          WHERE len(ahead) = least(n_words, 5))
), texts AS (
    SELECT doc_id, {_TEXT_SQL} AS body, count(*) OVER (PARTITION BY {_TEXT_SQL}) AS n_copies FROM documents
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    UNION
    SELECT a.doc_id, b.doc_id FROM texts a JOIN texts b USING (body)
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, class_id, n_links, n_copies
FROM texts
JOIN (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
