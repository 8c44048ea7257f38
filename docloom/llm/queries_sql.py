"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM docs
), windows AS (
    SELECT doc_id, place, n_words,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) run
    FROM words
), repeats AS (
    SELECT doc_id, place FROM windows WHERE place + 19 <= n_words
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), measured AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS INT) AS rank, vec_id, score
FROM measured QUALIFY rank <= 10
"""
