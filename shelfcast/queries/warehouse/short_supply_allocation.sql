WITH shares AS (
    SELECT *, sum(boxes) OVER (PARTITION BY load_plan_date, product_id) AS total, total * 4 // 5 AS supply,
           supply * boxes // total AS whole, supply * boxes % total AS fraction
    FROM ($ordered_boxes)
)
SELECT load_plan_date, branch_id, product_id, boxes AS ordered_boxes,
       (whole + (row_number() OVER (pool ORDER BY fraction DESC, branch_id)
                 <= supply - sum(whole) OVER pool)::INT)::BIGINT AS granted_boxes
FROM shares WINDOW pool AS (PARTITION BY load_plan_date, product_id)
