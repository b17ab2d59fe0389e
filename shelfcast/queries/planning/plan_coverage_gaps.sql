WITH selling AS (
    SELECT branch_id, product_id, max(sale_date) AS last_sale_date FROM sale
    WHERE sale_count > 0 AND sale_date BETWEEN DATE '2020-01-02' AND DATE '2020-02-05' GROUP BY ALL
)
SELECT branch_id, product_id, last_sale_date, count(*)::INT AS missing_days, min(sale_plan_date) AS first_missing_date
FROM (SELECT *, DATE '2020-02-06' + unnest(range(7))::INT AS sale_plan_date FROM selling)
ANTI JOIN (SELECT * FROM stored_sales_plan WHERE sale_plan_count IS NOT NULL)
     USING (sale_plan_date, branch_id, product_id)
GROUP BY ALL
