-- Missing, repeated and unnumbered images per series.
WITH series AS (
    SELECT study, subject, session_dir, series_number, count(*) AS n_files,
        coalesce(list(instance_number) FILTER (instance_number >= 1), []) AS instances
    FROM mri_headers
    WHERE series_number IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (instances), n_files - len(instances) AS n_unnumbered,
    list_max(instances) AS last_instance,
    coalesce(last_instance, 0) - len(list_distinct(instances)) AS n_missing,
    CASE WHEN n_missing > 0
        THEN list_min([i FOR i IN range(1, n_files + 2) IF NOT list_contains(instances, i)])::INTEGER
    END AS first_missing,
    len(instances) - len(list_distinct(instances)) AS n_repeated,
    n_unnumbered = 0 AND n_missing = 0 AND n_repeated = 0 AS complete
FROM series
