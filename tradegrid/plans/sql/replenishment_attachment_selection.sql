-- uses: attachments
SELECT saved_name, message_id, sent_at, file_path, count(*) OVER (PARTITION BY saved_name) AS copies
FROM (
    SELECT *, strftime(sent_at, '%Y-%m-%d_') || file_name AS saved_name FROM mailed
    WHERE sent_at::DATE BETWEEN DATE '2024-04-01' AND DATE '2024-04-22'
      AND subject ILIKE '%Replenishment Report%' AND file_name ILIKE '%Replenishment Repot%'
)
QUALIFY row_number() OVER (PARTITION BY saved_name ORDER BY sent_at DESC, message_id DESC, attachment_no DESC) = 1
