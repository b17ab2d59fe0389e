SELECT remain_date + 1 AS load_plan_date, branch_id, product_id, message_id, remain_count AS stock,
       coalesce(sum(sale_plan_count), 0)::BIGINT AS demand,
       greatest(ceil((demand - remain_count) / count_of_units), 0)::BIGINT AS box_count
FROM ($newest_counts)
JOIN ($box_sizes) USING (product_id) JOIN stored_sales_plan USING (branch_id, product_id)
WHERE sale_plan_date BETWEEN remain_date + 1 AND remain_date + 3
GROUP BY remain_date, branch_id, product_id, message_id, remain_count, count_of_units
