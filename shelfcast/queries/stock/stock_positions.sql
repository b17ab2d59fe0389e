-- Each morning on its own, from all history.
WITH mornings AS (SELECT DATE '2020-02-06' - unnest([14, 7, 0]) AS position_date),
last_counts AS (
    SELECT position_date, branch_id, product_id, remain_date, remain_count
    FROM mornings JOIN remain ON remain_date < position_date AND remain_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY position_date, branch_id, product_id
                               ORDER BY remain_date DESC, remain_count) = 1
)
SELECT c.*, coalesce(sum(sale_count), 0)::BIGINT AS sold_since
FROM last_counts c
LEFT JOIN sale s ON s.branch_id = c.branch_id AND s.product_id = c.product_id
                AND sale_date > remain_date AND sale_date < position_date
GROUP BY ALL
