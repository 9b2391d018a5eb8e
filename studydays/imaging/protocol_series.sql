-- uses: consented
-- The first file of each consented subject's protocol series, with totals over the series.
WITH files AS (
    SELECT * REPLACE (
            CASE WHEN isfinite(slice_thickness) THEN slice_thickness END AS slice_thickness,
            CASE WHEN isfinite(patient_weight) THEN patient_weight END AS patient_weight
        ),
        CASE WHEN series_description LIKE 'SMS%' THEN 'bold' WHEN series_description LIKE 'ASL%' THEN 'asl'
            WHEN series_description LIKE 'T1%RMS' THEN 't1' END AS seriesType,
        try_strptime(study_date || ' ' || study_time[:6], '%Y%m%d %H%M%S') AS ts,
        timezone('America/New_York', timezone('UTC', ts)) AS local_ts
    FROM mri_headers
    JOIN consented USING (study, subject)
    WHERE series_number IS NOT NULL AND series_description NOT LIKE '%SBRef'
        AND regexp_full_match(study_date, '\d{8}') AND study_date >= '0001'
        AND regexp_full_match(study_time, '([01]\d|2[0-3])[0-5]\d[0-5]\d(\.\d{1,6})?')
)
SELECT study, subject, session_dir, series_number AS seriesNum,
    (local_ts::DATE - consent_date + 1)::INTEGER AS day,
    dayofweek(local_ts)::INTEGER AS weekday,
    strftime(local_ts, '%H:%M:%S') AS timeofday,
    coalesce(accession_number, patient_id, patient_name) AS XNAT_sessionID,
    series_description AS seriesDesc, seriesType,
    CASE WHEN isfinite(repetition_time) THEN repetition_time END AS tr,
    CASE WHEN isfinite(echo_time) THEN echo_time END AS te,
    round_even(round(slice_thickness * 1000, 8), 0) / 1000 AS sliceThickness,
    CASE WHEN isfinite(flip_angle) THEN flip_angle END AS flipAngle,
    max(instance_number) OVER series AS frameNum,
    tr * frameNum / 1000 AS seriesDurationSec,
    software_versions AS software,
    round_even(round(patient_weight * 1000, 8), 0) / 1000 AS weight,
    try_cast(regexp_replace(patient_age, '[^0-9]', '', 'g') AS INTEGER) AS age,
    manufacturer, manufacturer_model_name AS manufacturerModel, device_serial_number AS device,
    CASE WHEN isfinite(magnetic_field_strength) THEN magnetic_field_strength END AS fieldStrength,
    image_rows, pixel_spacing,
    count(*) OVER series AS n_files,
    timezone('UTC', max(received_at) OVER series) AS last_received_at
FROM files
WHERE seriesType IS NOT NULL AND ts IS NOT NULL
WINDOW series AS (PARTITION BY study, subject, session_dir, series_number)
QUALIFY path = min(path) OVER series
