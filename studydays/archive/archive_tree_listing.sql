-- uses: tree_entries, tree_statuses
WITH totals AS (
    SELECT array_to_string(parts[:n], '/') AS path, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes
    FROM tree_entries, generate_series(1, len(parts)) AS levels (n) WHERE kind = 'file' GROUP BY 1
), subject_folders AS (
    SELECT path, status FROM tree_entries JOIN tree_statuses ON study = parts[2] AND subject = parts[3]
    WHERE kind = 'folder' AND len(parts) = 3 AND NOT regexp_matches(path, '(^|/)\.')
)
SELECT path, kind, len(parts)::INT AS depth, coalesce(n_files, 0) AS n_files, coalesce(total_bytes, 0) AS size_bytes,
    status
FROM tree_entries LEFT JOIN totals USING (path) LEFT JOIN subject_folders USING (path)
