SELECT ['series', 'branch', 'product', 'chain'][grouping(branch_id, product_id) + 1] AS level, branch_id, product_id,
       count(*) AS compared_days, sum(sold)::BIGINT AS actual_units, sum(planned)::BIGINT AS planned_units,
       sum(abs(planned - sold))::BIGINT AS abs_error,
       abs_error / nullif(sum(abs(sold)), 0) AS wape, (planned_units - actual_units) / nullif(sum(abs(sold)), 0) AS bias
FROM ($day_totals)
JOIN (SELECT sale_plan_date AS sale_date, branch_id, product_id, sum(sale_plan_count) AS planned
      FROM stored_sales_plan WHERE sale_plan_count IS NOT NULL GROUP BY ALL) USING (sale_date, branch_id, product_id)
GROUP BY CUBE (branch_id, product_id) HAVING count(*) > 0
