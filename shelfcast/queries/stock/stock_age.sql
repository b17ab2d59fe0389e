WITH stock AS (
    SELECT branch_id, product_id, max(remain_date) AS stock_date, arg_max(counted, remain_date) AS units, count_of_units
    FROM ($snapshots) JOIN ($box_sizes) USING (product_id) GROUP BY ALL
), lots AS (
    SELECT branch_id, product_id, load_plan_date, (stock_date - load_plan_date)::INT AS age_days,
           least(boxes * count_of_units, units - (sum(boxes) OVER newest_first - boxes) * count_of_units)::BIGINT
               AS units_on_hand
    FROM stock JOIN ($ordered_boxes) USING (branch_id, product_id) WHERE load_plan_date <= stock_date
    WINDOW newest_first AS (PARTITION BY branch_id, product_id ORDER BY load_plan_date DESC)
    QUALIFY units_on_hand > 0
)
SELECT * FROM lots
UNION ALL
SELECT branch_id, product_id, NULL, NULL, (units - coalesce(sum(units_on_hand), 0))::BIGINT AS left_over
FROM stock LEFT JOIN lots USING (branch_id, product_id) GROUP BY branch_id, product_id, units HAVING left_over > 0
