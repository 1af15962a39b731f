"""DuckDB SQL reference implementations of the corpus reports, used by the tests to verify results."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT FALSE AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT TRUE, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT id AS item_id, place AS item_place, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), phrases AS MATERIALIZED (
    SELECT id, place, array_to_string(run[:width], ' ') AS phrase
    FROM runs, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), occurrences AS (
    SELECT id, item_id, place, item_place, width FROM phrases JOIN windows USING (phrase)
), hits AS (
    SELECT DISTINCT id, item_id, place - item_place AS diagonal, unnest(range(place, place + width)) AS hit
    FROM occurrences
), matches AS (
    SELECT id, item_id, hit, count(*) OVER (PARTITION BY id, item_id, diagonal, origin) AS length
    FROM (SELECT *, hit - row_number() OVER (PARTITION BY id, item_id, diagonal ORDER BY hit) AS origin FROM hits)
), per_document AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items, max(length) AS longest
    FROM matches GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN per_document USING (id) WHERE NOT is_item
"""
