-- uses: line_pieces
SELECT line_id, authority_code, date_text, time_text, condition, reported_at FROM line_pieces
