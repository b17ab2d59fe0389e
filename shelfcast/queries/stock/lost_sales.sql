WITH days AS (
    SELECT c.*, isodow(remain_date) AS dw, coalesce(sold, 0) AS sold
    FROM ($snapshots) c
    LEFT JOIN ($day_totals) t ON t.branch_id = c.branch_id AND t.product_id = c.product_id AND sale_date = remain_date
)
SELECT branch_id, product_id, count(*)::INT AS counted_days, (count(*) FILTER (counted <= 0))::INT AS out_days,
       coalesce(sum(greatest(usual - sold, 0)) FILTER (counted <= 0), 0)::BIGINT AS lost_units,
       avg((counted > 0)::INT) AS availability
FROM days
LEFT JOIN (SELECT branch_id, product_id, dw, sum(sold) // count(*) AS usual FROM days WHERE counted > 0 GROUP BY ALL)
     USING (branch_id, product_id, dw)
GROUP BY ALL
