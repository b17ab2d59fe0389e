SELECT sale_plan_date, branch_id, product_id, old_count, sale_plan_count::BIGINT AS new_count,
       coalesce(new_count, 0) - coalesce(old_count, 0) AS difference,
       CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed' ELSE 'changed' END AS revision
FROM ($sales_plan)
FULL JOIN (SELECT sale_plan_date, branch_id, product_id, sum(sale_plan_count)::BIGINT AS old_count
           FROM stored_sales_plan WHERE sale_plan_date BETWEEN DATE '2020-02-06' AND DATE '2020-02-12' GROUP BY ALL)
     USING (sale_plan_date, branch_id, product_id)
WHERE old_count IS DISTINCT FROM new_count
