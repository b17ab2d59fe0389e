-- The products that have a positive box capacity.
SELECT product_id, box_type_id, count_of_units FROM product JOIN box_type USING (box_type_id) WHERE count_of_units > 0
