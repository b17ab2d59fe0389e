SELECT load_plan_date, branch_id, product_id, box_count AS load_plan_box_count FROM ($replenishment_cycle)
