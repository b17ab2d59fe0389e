SELECT DATE '2020-02-06' AS load_plan_date, branch_id, product_id, box_count AS load_plan_box_count
FROM ($round_to_boxes)
