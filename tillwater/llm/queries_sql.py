"""Brute-force (all-pairs) DuckDB SQL versions of the similarity searches and joins."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
    FROM (SELECT q.vec_id AS query_id, c.vec_id,
                 list_inner_product(q.vector, c.vector)::BIGINT AS score
          FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id != q.vec_id)
    WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
    QUALIFY rank <= 5"""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
        ]) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
