"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = r"""
WITH hashed AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS bytes, sha256(coalesce(html, '')) AS digest FROM pages
), compared AS (
    SELECT *, CASE WHEN bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY digest), page_id) END AS earlier
    FROM hashed
)
SELECT page_id, bytes AS payload_bytes, digest AS payload_digest,
       CASE WHEN earlier IS NULL THEN 'response' ELSE 'revisit' END AS record_type, earlier AS refers_to,
       coalesce(nullif(url, ''), 'about:blank')
           .replace(chr(9), '%09').replace(chr(10), '%0A').replace(chr(13), '%0D').replace(' ', '%20') AS target_uri
FROM compared
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, content, row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place,
           count(*) OVER (PARTITION BY doc_id) AS doc_lines, count(*) OVER (PARTITION BY content) AS copies,
           greatest(len(regexp_extract_all(content, '[^ \t\r]+')), length(content) // 10) AS words
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content <> ''
), runs AS (
    SELECT doc_id, place - step AS start, width, list(content ORDER BY place) AS run, list(number) AS numbers
    FROM filled, range(1, 4) widths(width), range(3) steps(step) WHERE step < width
    GROUP BY doc_id, doc_lines, start, width
    HAVING count(*) = width AND (width IN (3, doc_lines) OR sum(words) >= 3 OR width = 1 AND min(copies) >= 10)
), compared AS (
    SELECT *, first(doc_id) OVER equal AS first_doc, first(start) OVER equal AS first_start
    FROM runs
    WINDOW equal AS (PARTITION BY run ORDER BY doc_id, start)
), removed AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS gone
    FROM compared WHERE doc_id > first_doc OR start >= first_start + width
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS kept,
           count(gone) AS lost
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, kept AS text, coalesce(lost, 0) AS n_removed_lines FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_VECTORS = r"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = rf"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest([words[at_word:at_word + width - 1] FOR at_word IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
), texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), runs AS (
    SELECT doc_id, unnest(starts) AS start, unnest([words[at_word:at_word + width - 1] FOR at_word IN starts]) AS run
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM texts, (SELECT DISTINCT width FROM windows))
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[at_word:at_word + 4], ' ') FOR at_word IN range(1, greatest(len(words) - 3, 2))
        IF len(words) > 0
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), held AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id AS origin, doc_id FROM sets
    UNION
    SELECT origin, other_id FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""
