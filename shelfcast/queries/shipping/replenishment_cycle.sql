SELECT DATE '2020-02-06' AS load_plan_date, branch_id, product_id, demand, coalesce(s.stock, 0) AS stock,
       greatest(ceil((demand - coalesce(s.stock, 0)) / count_of_units), 0)::BIGINT AS box_count,
       box_count * count_of_units AS unit_count
FROM (SELECT branch_id, product_id, sum(sale_plan_count)::BIGINT AS demand
      FROM ($sales_plan) WHERE sale_plan_date <= DATE '2020-02-08' GROUP BY ALL)
JOIN ($box_sizes) USING (product_id)
LEFT JOIN ($stock_estimate) s USING (branch_id, product_id)
