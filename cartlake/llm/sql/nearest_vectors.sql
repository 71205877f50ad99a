WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x)) = []
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, v.vector), lambda x: x[1] * x[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
