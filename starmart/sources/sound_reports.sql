-- The weather lines that have a moment, a condition and a code without spaces.
-- uses: line_pieces
SELECT line_id, authority_code, reported_at, condition, report_date, delivered_on
FROM line_pieces
WHERE reported_at IS NOT NULL AND condition <> '' AND authority_code <> '' AND NOT contains(authority_code, ' ')
