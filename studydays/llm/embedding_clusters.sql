WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len(vector) = 64
), centroids AS (
    SELECT 0 AS iteration, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster, vector AS centroid
    FROM vectors QUALIFY cluster < 8
    UNION ALL
    SELECT iteration + 1, cluster, CASE WHEN members IS NULL THEN centroid ELSE [
        floor(list_sum([member[i] FOR member IN members]) / len(members))::BIGINT FOR i IN generate_series(1, 64)] END
    FROM centroids LEFT JOIN (
        SELECT cluster, list(vector) AS members FROM (
            SELECT vector, first(cluster ORDER BY
                list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(vector, centroid)]), cluster) AS cluster
            FROM vectors, centroids GROUP BY vec_id, vector
        ) GROUP BY cluster
    ) USING (cluster)
    WHERE iteration < 10
), assigned AS (
    SELECT vec_id, cluster, centroid,
        list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(vector, centroid)])::BIGINT AS distance
    FROM vectors, centroids WHERE iteration = 10
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
