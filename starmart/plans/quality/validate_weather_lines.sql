-- uses: line_pieces
SELECT line_id,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN list_count([authority_code, date_text, time_text, condition]) < 4 THEN 'missing_piece'
            WHEN authority_code = '' OR local_authority_ons_code IS NULL THEN 'unknown_authority'
            WHEN report_date IS NULL THEN 'bad_date'
            WHEN reported_at IS NULL THEN 'bad_time'
            WHEN condition = '' THEN 'no_condition' END AS reason,
       line_text
FROM line_pieces LEFT JOIN local_authorities ON authority_code = local_authority_ons_code
WHERE reason IS NOT NULL
