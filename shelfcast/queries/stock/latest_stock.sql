SELECT branch_id, product_id, remain_date, remain_count
FROM remain WHERE remain_date < DATE '2020-02-06' AND remain_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch_id, product_id ORDER BY remain_date DESC, remain_count) = 1
