SELECT sale_plan_date, branch_id, product_id, coalesce(sum(sale_plan_count), 0)::BIGINT AS planned
FROM stored_sales_plan GROUP BY ALL
