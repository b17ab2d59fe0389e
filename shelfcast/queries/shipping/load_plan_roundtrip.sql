SELECT * FROM ($load_plan)
UNION ALL
SELECT * FROM stored_load_plan WHERE load_plan_date <> DATE '2020-02-06'
