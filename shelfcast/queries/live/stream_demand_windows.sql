SELECT product_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS line_count,
       sum(quantity)::BIGINT AS units
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, sold_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM ($counted_lines))
GROUP BY product_id, window_start
