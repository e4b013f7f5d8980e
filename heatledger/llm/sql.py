"""DuckDB reference queries that the tests compare with the corpus reports. Written for clarity rather than scale."""

REPEATED_PASSAGES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT doc, place, string_agg(word, ' ') OVER next_words AS passage FROM words
    WINDOW next_words AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER next_words = 35
), removed AS (
    SELECT DISTINCT doc, unnest(range(place, place + 35)) AS place
    FROM (SELECT doc, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc, place) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""

_NORMALISED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_NORMALISED_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_NORMALISED_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, array_to_string(words[place + 1 : place + width], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS place FROM items WHERE width > 0)
), onward AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
), doc_windows AS (
    SELECT doc, place, width, array_to_string(words[1 : width], ' ') AS passage
    FROM onward JOIN (SELECT DISTINCT width FROM items WHERE width > 0) ON width <= len(words)
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
        FROM doc_windows JOIN item_windows USING (passage)
    ) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""
