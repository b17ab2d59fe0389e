SELECT sale_plan_date, p.branch_id, p.product_id, sale_plan_count::BIGINT - counted AS need, count_of_units,
       if(need < 0, 0, ceil(need / count_of_units))::BIGINT AS box_count
FROM stored_sales_plan p
LEFT JOIN ($snapshots) s ON s.branch_id = p.branch_id AND s.product_id = p.product_id
                        AND remain_date = sale_plan_date - 1
LEFT JOIN ($product_packaging) b ON b.product_id = p.product_id
WHERE coalesce(count_of_units > 0, true)
