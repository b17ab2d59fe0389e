SELECT product_id, name, box_type_id, count_of_units FROM product JOIN box_type USING (box_type_id)
