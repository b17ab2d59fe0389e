SELECT l.*, load_plan_box_count::BIGINT * count_of_units AS unit_count
FROM stored_load_plan l JOIN ($product_packaging) USING (product_id)
