"""Brute-force DuckDB SQL reference implementations of the corpus queries, used by the tests."""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda it: it IS NULL OR NOT isfinite(it))) = 0
        AND len(list_filter(embedding, lambda it: it <> 0)) > 0
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_cosine_similarity(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON len(query.vector) = len(other.vector)
    WHERE query.vec_id % 50 = 0 AND other.vec_id <> query.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS n_shingles, shingles FROM (
        SELECT doc_id, list_distinct(list_transform(
            generate_series(1, greatest(len(words) - 2, sign(len(words)))),
            lambda place: concat_ws(' ', words[place], words[place + 1], words[place + 2])
        )) AS shingles
        FROM texts)
),
postings AS MATERIALIZED (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 90 * (a.n_shingles + b.n_shingles - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached_id FROM sets
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM sets
JOIN (SELECT doc_id, min(reached_id) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
