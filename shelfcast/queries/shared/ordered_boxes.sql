SELECT load_plan_date, branch_id, product_id, sum(load_plan_box_count)::BIGINT AS boxes
FROM stored_load_plan WHERE load_plan_box_count > 0 GROUP BY ALL
