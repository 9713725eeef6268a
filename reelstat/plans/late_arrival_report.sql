-- Rows, late rows (over two hours after the event) and largest delay per UTC arrival day.
SELECT strftime(CAST(received_at AS TIMESTAMP), '%Y-%m-%d') AS arrival_day,
       COUNT(*) AS rating_rows,
       COUNT(*) FILTER (WHERE received_at > to_timestamp(rated_at + 7200)) AS late_rows,
       MAX(CAST(floor(epoch(received_at)) AS BIGINT) - rated_at) AS max_delay_seconds
FROM ratings GROUP BY 1
