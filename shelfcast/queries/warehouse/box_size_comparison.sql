WITH tried AS (
    SELECT product_id, box_type_id, planned,
           unnest((SELECT list(DISTINCT count_of_units) FROM box_type WHERE count_of_units > 0)) AS size
    FROM ($planned_units) JOIN product USING (product_id) WHERE planned > 0
)
SELECT product_id, size AS count_of_units, sum(planned)::BIGINT AS need_units,
       sum(ceil(planned / size))::BIGINT AS box_count, box_count * size - need_units AS surplus_units,
       coalesce(own.count_of_units = size, false) AS is_current
FROM tried LEFT JOIN box_type own USING (box_type_id) GROUP BY product_id, size, own.count_of_units
