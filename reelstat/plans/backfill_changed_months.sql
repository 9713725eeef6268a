-- Rows per month, and how many of them arrived from 2024 on.
SELECT CAST(year(make_timestamp(rated_at * 1000000)) AS INTEGER) AS rated_year,
       strftime(make_timestamp(rated_at * 1000000), '%m') AS rated_month, count(*) AS row_count,
       count(*) FILTER (received_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS added_rows,
       CASE added_rows WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'new' ELSE 'extended' END AS state
FROM ratings GROUP BY 1, 2
