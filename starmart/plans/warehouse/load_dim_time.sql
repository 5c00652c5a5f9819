-- uses: keyed_counts
SELECT timestamp_id, digits[1:4]::INT AS year, digits[5:6]::INT AS month, digits[7:8]::INT AS day,
       digits[9:]::INT AS hour
FROM (SELECT DISTINCT timestamp_id, timestamp_id::VARCHAR AS digits FROM keyed_counts)
