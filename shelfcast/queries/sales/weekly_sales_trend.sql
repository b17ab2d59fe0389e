WITH sold AS ($weekly_units),
weeks AS (
    SELECT branch_id, product_id, week_start, coalesce(units, 0) AS units
    FROM (SELECT branch_id, product_id,
                 unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
          FROM sold GROUP BY branch_id, product_id)
    LEFT JOIN sold USING (week_start, branch_id, product_id)
)
SELECT *, lag(units) OVER by_week AS previous_units,
       if(previous_units > 0, (units - previous_units) / previous_units, NULL) AS growth,
       avg(units) OVER (by_week ROWS 3 PRECEDING) AS moving_mean
FROM weeks WINDOW by_week AS (PARTITION BY branch_id, product_id ORDER BY week_start)
