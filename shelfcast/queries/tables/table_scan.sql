SELECT 'stored_sales_plan' AS table_name, sale_plan_date AS row_date, dw, branch_id, product_id,
       sale_plan_count AS count
FROM stored_sales_plan
UNION ALL
SELECT 'stored_load_plan', load_plan_date, NULL, branch_id, product_id, load_plan_box_count FROM stored_load_plan
