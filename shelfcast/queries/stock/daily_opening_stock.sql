WITH counts AS ($snapshots),
days AS (
    SELECT branch_id, product_id,
           unnest(generate_series(min(remain_date) + 1, (SELECT max(remain_date) + 1 FROM remain),
                                  INTERVAL 1 DAY))::DATE AS stock_date
    FROM counts GROUP BY branch_id, product_id
)
SELECT stock_date, d.branch_id, d.product_id, remain_date,
       greatest(counted - coalesce(sum(sale_count), 0), 0)::BIGINT AS stock,
       remain_date <> stock_date - 1 AS is_estimated
FROM days d
ASOF JOIN counts c ON c.branch_id = d.branch_id AND c.product_id = d.product_id AND stock_date > remain_date
LEFT JOIN sale s ON s.branch_id = d.branch_id AND s.product_id = d.product_id
                AND sale_date > remain_date AND sale_date < stock_date
GROUP BY stock_date, d.branch_id, d.product_id, remain_date, counted
