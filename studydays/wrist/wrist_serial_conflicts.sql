-- uses: wrist_times
-- Overlapping recordings of one watch on two subjects.
WITH recordings AS (
    SELECT serial_no, study, subject, upload_id, min(ts) AS first_ts, max(ts) AS last_ts
    FROM wrist_samples
    JOIN wrist_times USING (local_time)
    WHERE serial_no <> ''
    GROUP BY ALL
)
SELECT a.serial_no, a.study AS study_a, a.subject AS subject_a, a.upload_id AS upload_a,
    b.study AS study_b, b.subject AS subject_b, b.upload_id AS upload_b,
    greatest(a.first_ts, b.first_ts) AS overlap_start, least(a.last_ts, b.last_ts) AS overlap_end
FROM recordings a
JOIN recordings b ON a.serial_no = b.serial_no AND [a.study, a.subject] < [b.study, b.subject]
WHERE overlap_start <= overlap_end
