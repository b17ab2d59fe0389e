SELECT branch_id, product_id, coalesce(s.stock, 0) AS stock,
       greatest(ceil((low - coalesce(s.stock, 0)) / count_of_units), 0)::BIGINT AS min_boxes,
       greatest(ceil((usual - coalesce(s.stock, 0)) / count_of_units), 0)::BIGINT AS avg_boxes,
       greatest(ceil((high - coalesce(s.stock, 0)) / count_of_units), 0)::BIGINT AS max_boxes
FROM (SELECT branch_id, product_id, sum(lowest) AS low, sum(sale_plan_count) AS usual, sum(highest) AS high
      FROM ($forecast_week) WHERE sale_plan_date <= DATE '2020-02-08' GROUP BY ALL)
JOIN ($box_sizes) USING (product_id)
LEFT JOIN ($stock_estimate) s USING (branch_id, product_id)
