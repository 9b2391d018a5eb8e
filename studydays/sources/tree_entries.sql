WITH joined AS (
    SELECT path, list_reduce(list(content ORDER BY piece_no), lambda before, piece: before || piece) AS content
    FROM (SELECT DISTINCT ON (path, piece_no) * FROM archive_file_pieces) GROUP BY path
), named AS (
    SELECT path, 'file' AS kind, octet_length(content) AS size_bytes, content FROM joined
    UNION ALL SELECT path, 'file', size_bytes, content FROM archive_files ANTI JOIN joined USING (path)
    UNION ALL SELECT path, 'folder', NULL, NULL FROM archive_folders
), possible AS (
    SELECT *, string_split(path, '/') AS parts FROM named
    WHERE NOT contains(path, chr(0))
        AND NOT list_bool_or([part IN ('', '.', '..') OR strlen(part) > 255 FOR part IN string_split(path, '/')])
), folders AS (
    SELECT DISTINCT array_to_string(parts[:n], '/') AS path, parts[:n] AS parts
    FROM possible, generate_series(1, len(parts) - (kind = 'file')::INT) AS levels (n)
)
SELECT path, kind, parts, size_bytes, content FROM possible ANTI JOIN folders USING (path) WHERE kind = 'file'
UNION ALL SELECT path, 'folder', parts, NULL, NULL FROM folders
