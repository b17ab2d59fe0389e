SELECT DISTINCT comment, dw, sale_date, b.name AS branch, p.name AS product, sale_count
FROM (SELECT 'actual_sale' AS comment, * FROM sale UNION ALL SELECT 'predicted_sale', * FROM stored_sales_plan)
JOIN branch b USING (branch_id) JOIN product p USING (product_id)
WHERE product_id = 2
