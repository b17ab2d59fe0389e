SELECT load_plan_date, branch_id, coalesce(b.name, '') AS branch_name,
       (row_number() OVER (PARTITION BY load_plan_date, branch_id ORDER BY product_id))::INT AS line_no,
       product_id, coalesce(p.name, '') AS product_name, boxes AS box_count, boxes * count_of_units AS unit_count,
       (sum(boxes) OVER (PARTITION BY load_plan_date, branch_id))::BIGINT AS note_boxes
FROM ($ordered_boxes)
JOIN branch b USING (branch_id) JOIN product p USING (product_id) JOIN ($box_sizes) USING (product_id)
