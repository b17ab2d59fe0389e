SELECT * FROM ($daily_load_plan) WHERE product_id = 6 OR branch_id = 3
UNION ALL
SELECT * FROM stored_load_plan WHERE NOT (load_plan_date = DATE '2020-02-06' AND (product_id = 6 OR branch_id = 3))
