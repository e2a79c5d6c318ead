"""Naive, quadratic DuckDB implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"SELECT doc_id, regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS start FROM ({_WORDS.format(text=_LOWERED)}))
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION
    SELECT origin, partner FROM reached JOIN links USING (doc_id)
)
SELECT origin AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = origin) AS n_shingles,
       min(reached.doc_id) AS component_id
FROM reached GROUP BY origin
"""

DEDUPLICATED_PASSAGES = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM ({_WORDS.format(text="text")})
),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
