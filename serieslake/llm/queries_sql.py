"""DuckDB reference SQL for selected corpus queries, without sketches or hash-based matching."""

_LOWER_TEXT_SQL = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

NEAR_DEDUP = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda start: array_to_string(words[start:start + 4], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles AS x JOIN shingles AS y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place,
           unnest(list_transform(
               generate_series(1, len(words) - 49),
               lambda start: array_to_string(words[start:start + 49], ' ')
           )) AS passage
    FROM texts
), starts AS (
    SELECT doc_id, word, place,
           passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM places
), judged AS (
    SELECT doc_id, word, place,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# Covers only the licence scan columns that do not depend on template matching.
LICENSE_MENTIONS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), mentions AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(list_transform(
        generate_series(1, len(words)),
        lambda start: CASE WHEN words[start:start + 1] = ['mit', 'license'] THEN 'mit'
                           WHEN words[start:start + 1] = ['apache', 'license'] THEN 'apache'
                           WHEN words[start:start + 2] = ['general', 'public', 'license'] THEN 'gpl'
                      END
    )) AS label
    FROM texts
)
SELECT doc_id, len(any_value(words)) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM mentions WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id
"""
