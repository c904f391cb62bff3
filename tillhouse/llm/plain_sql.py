"""Reference implementations of some of the jobs in single-node SQL (DuckDB) over ``documents``.

These are the shortest exact definitions and are not designed to scale. The tests compare job
output against them.
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, list_filter([
        {'word': i - 1, 'label': CASE
            WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END}
        FOR i IN generate_series(1, len(words))
    ], lambda place: place.label IS NOT NULL) AS places
    FROM split
)
SELECT doc_id, n_words, len(places) AS n_base,
       places[1].word AS first_word, places[-1].word AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ','), '')
       AS base_labels
FROM found
"""

BASE_MEASUREMENTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
           AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 2)) AS place,
           unnest([words[i:i + 2] FOR i IN generate_series(1, len(words) - 2)]) AS three
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
