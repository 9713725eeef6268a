-- Seconds since the same user's previous rating.
SELECT user_id, rated_at, prev_rated_at, rated_at - prev_rated_at AS gap_seconds FROM (
    SELECT user_id, rated_at,
           LAG(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS prev_rated_at
    FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
)
