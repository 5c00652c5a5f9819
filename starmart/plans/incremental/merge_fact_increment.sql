-- uses: hourly_totals
SELECT * EXCLUDE (first_delivery, last_delivery),
       CASE WHEN last_delivery < DATE '2014-01-01' THEN 'unchanged'
            WHEN first_delivery >= DATE '2014-01-01' THEN 'inserted' ELSE 'updated' END AS change
FROM hourly_totals
