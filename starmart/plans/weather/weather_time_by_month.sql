-- uses: weather_periods
SELECT authority_code, month::DATE AS month_start, condition,
       sum(date_diff('minute', greatest(from_date, month), least(to_date, month + INTERVAL 1 MONTH)))::BIGINT
           AS minutes,
       minutes / (day(last_day(month)) * 1440) AS share_of_month
FROM (
    SELECT *, unnest(range(date_trunc('month', from_date)::TIMESTAMP, to_date, INTERVAL 1 MONTH)) AS month
    FROM weather_periods
    WHERE from_date < to_date
)
GROUP BY authority_code, month, condition
