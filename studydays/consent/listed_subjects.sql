-- Every subject on a sheet, with the date on its first line if that is valid.
SELECT study, subject,
    CASE WHEN regexp_full_match(consent, '\d{4}-\d\d-\d\d') AND consent >= '0001'
        THEN try_cast(consent AS DATE) END AS consent_date
FROM consent_rows
WHERE subject <> ''
QUALIFY row_number() OVER (PARTITION BY study, subject ORDER BY line_no) = 1
