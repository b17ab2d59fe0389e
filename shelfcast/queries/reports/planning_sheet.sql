WITH figures AS (
    SELECT sheet_date, branch_id, product_id, sum(sale_count)::BIGINT AS sale_count,
           sum(sale_plan_count)::BIGINT AS sale_plan_count, min(remain_count) AS remain_count,
           sum(load_plan_box_count)::BIGINT AS box_count
    FROM (SELECT *, sale_date AS sheet_date FROM sale
          UNION ALL BY NAME SELECT *, remain_date AS sheet_date FROM remain
          UNION ALL BY NAME SELECT *, sale_plan_date AS sheet_date FROM stored_sales_plan
          UNION ALL BY NAME SELECT *, load_plan_date AS sheet_date FROM stored_load_plan)
    GROUP BY ALL
)
SELECT sheet_date, branch_id, product_id, b.name AS branch_name, p.name AS product_name,
       sale_count, sale_plan_count, remain_count, box_count, box_count * count_of_units AS shipped_units
FROM figures
LEFT JOIN branch b USING (branch_id) LEFT JOIN product p USING (product_id) LEFT JOIN ($box_sizes) USING (product_id)
