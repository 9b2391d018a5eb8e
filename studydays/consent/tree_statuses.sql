-- uses: tree_entries
WITH sheets AS (
    SELECT parts[2] AS study,
        string_split(regexp_replace(decode(content, 'replace'), '^\x{FEFF}', ''), chr(10)) AS lines
    FROM tree_entries WHERE path = 'GENERAL/' || parts[2] || '/' || parts[2] || '_metadata.csv'
), lines AS (
    SELECT study, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line FROM sheets
), records AS (
    SELECT study, line_no, [
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(field, '^"([^"]|"")*"?', '')
        FOR field IN regexp_extract_all(',' || line, ', *((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
    FROM lines WHERE line != ''
), headers AS (
    SELECT study, min(line_no) AS header_line,
        list_position(arg_min(fields, line_no), 'Subject ID') AS subject_at,
        list_position(arg_min(fields, line_no), 'Consent') AS consent_at
    FROM records GROUP BY study HAVING subject_at > 0 AND consent_at > 0
), consents AS (
    SELECT study, fields[subject_at] AS subject, first(fields[consent_at] ORDER BY line_no) AS consent
    FROM records JOIN headers USING (study) WHERE line_no > header_line GROUP BY ALL
    HAVING regexp_full_match(consent, '\d{4}-\d\d-\d\d') AND try_cast(consent AS DATE) >= DATE '0001-01-01'
), subjects AS (
    SELECT parts[2] AS study, parts[3] AS subject, bool_or(parts[1] = 'GENERAL') AS is_enrolled
    FROM tree_entries WHERE kind = 'folder' AND len(parts) = 3 GROUP BY ALL
)
SELECT study, subject, CASE
    WHEN header_line IS NULL THEN 'no_sheet' WHEN consent IS NULL THEN 'no_consent'
    WHEN is_enrolled THEN 'eligible' ELSE 'no_folder' END AS status
FROM subjects LEFT JOIN headers USING (study) LEFT JOIN consents USING (study, subject)
