SELECT * FROM ($sales_plan)
UNION ALL
SELECT * FROM stored_sales_plan WHERE sale_plan_date NOT BETWEEN DATE '2020-02-06' AND DATE '2020-02-12'
