SELECT branch_id, product_id, coalesce(sum(sale_plan_count), 0)::BIGINT AS demand,
       (count(DISTINCT sale_plan_date) FILTER (sale_plan_count IS NOT NULL))::INT AS days_covered
FROM stored_sales_plan WHERE sale_plan_date BETWEEN DATE '2020-02-06' AND DATE '2020-02-08' GROUP BY ALL
