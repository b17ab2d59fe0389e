WITH lines AS (
    SELECT *, lag(sold_at) OVER (PARTITION BY branch_id ORDER BY sold_at) AS previous
    FROM (SELECT DISTINCT line_id, branch_id, sold_at FROM till_line WHERE sold_at IS NOT NULL)
), sessions AS (
    SELECT branch_id, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at, count(*) AS line_count
    FROM (SELECT *, count(*) FILTER (sold_at > previous + INTERVAL 30 MINUTE)
                    OVER (PARTITION BY branch_id ORDER BY sold_at) AS session FROM lines)
    GROUP BY branch_id, session
)
SELECT *, (epoch_us(first_sold_at) - lag(epoch_us(last_sold_at)) OVER (PARTITION BY branch_id ORDER BY first_sold_at))
          // 1000000 AS silence_seconds
FROM sessions
