WITH gaps AS (
    SELECT branch_id, product_id, remain_date + 1 AS gap_start,
           coalesce(lead(remain_date) OVER by_date - 1, (SELECT max(remain_date) FROM remain)) AS gap_end,
           lead(remain_date) OVER by_date IS NULL AS is_open
    FROM ($snapshots) WINDOW by_date AS (PARTITION BY branch_id, product_id ORDER BY remain_date)
)
SELECT g.branch_id, g.product_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days, is_open,
       coalesce(sum(sale_count), 0)::BIGINT AS sold_units
FROM gaps g
LEFT JOIN sale s ON s.branch_id = g.branch_id AND s.product_id = g.product_id
                AND sale_date BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end GROUP BY ALL
