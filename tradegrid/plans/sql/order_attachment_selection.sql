-- uses: attachments
WITH named AS (
    SELECT *, left(array_to_string(regexp_extract_all(file_name, '[^\s\pZ]+')[4:6], ' '), -9) AS date_text
    FROM mailed WHERE subject ILIKE '%Secondary CCFOT%'
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
                   THEN try_strptime(date_text, ['%d %b %Y', '%d %B %Y'])::DATE END AS file_date
    FROM named
)
SELECT message_id, attachment_no, file_name, file_path, file_date,
       CASE WHEN file_date IS NULL THEN 'undated'
            WHEN file_date NOT BETWEEN DATE '2024-04-01' AND DATE '2024-04-22' THEN 'out_of_range'
            WHEN lead(message_id) OVER copies IS NOT NULL THEN 'superseded' ELSE 'selected' END AS status
FROM dated
WINDOW copies AS (PARTITION BY file_name ORDER BY sent_at NULLS FIRST, message_id, attachment_no)
