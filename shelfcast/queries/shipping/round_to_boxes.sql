SELECT n.*, count_of_units, greatest(ceil(need / count_of_units), 0)::BIGINT AS box_count
FROM ($net_requirement) n JOIN ($box_sizes) USING (product_id)
