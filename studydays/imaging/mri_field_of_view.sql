-- uses: protocol_series
-- Series and subjects per protocol and field of view.
SELECT study, seriesDesc,
    try_cast(floor(pixel_spacing[1] * image_rows) AS BIGINT) || ' * '
        || try_cast(floor(pixel_spacing[2] * image_rows) AS BIGINT) AS fov,
    count(*) AS n_series, count(DISTINCT subject) AS n_subjects
FROM protocol_series
GROUP BY ALL
