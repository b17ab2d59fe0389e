SELECT load_plan_date, ['product', 'box_type', NULL, 'day'][grouping(box_type_id, product_id) + 1] AS level,
       box_type_id, product_id, sum(boxes)::BIGINT AS box_count, sum(boxes * count_of_units)::BIGINT AS unit_count,
       count(DISTINCT branch_id) AS branch_count
FROM ($ordered_boxes) JOIN ($box_sizes) USING (product_id)
GROUP BY load_plan_date, ROLLUP (box_type_id, product_id)
