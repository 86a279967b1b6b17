"""DuckDB equivalents of the queries in this package that can be expressed in SQL."""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])), 0)
               AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
"""


def _assign_clusters_cte(step: int) -> str:
    return f"""assigned{step} AS (
    SELECT vec_id, v, cluster,
           list_sum(list_transform(list_zip(v, c), lambda p: (p[1] - p[2]) * (p[1] - p[2])))
               AS distance
    FROM vectors, centroids{step}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""


def _update_centroids_cte(step: int) -> str:
    return f"""{_assign_clusters_cte(step)}, centroids{step + 1} AS (
    SELECT cluster, coalesce(moved, c) AS c
    FROM centroids{step} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY slot) AS moved
        FROM (SELECT cluster, slot, floor(sum(x) / count(*))::BIGINT AS mean
              FROM (SELECT cluster, unnest(v) AS x, generate_subscripts(v, 1) AS slot
                    FROM assigned{step})
              GROUP BY cluster, slot)
        GROUP BY cluster) USING (cluster)
)"""


EMBEDDING_CLUSTERS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, v AS c
    FROM vectors QUALIFY cluster < 16
), {", ".join(map(_update_centroids_cte, range(3)))}, {_assign_clusters_cte(3)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia,
       sha256(array_to_string(c, ',')) AS centroid_sha256
FROM assigned3 JOIN centroids3 USING (cluster)
"""
