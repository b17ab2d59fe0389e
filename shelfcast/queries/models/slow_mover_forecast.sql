WITH selling AS (
    SELECT *, sale_date - lag(sale_date, 1, first_row - 1)
                          OVER (PARTITION BY branch_id, product_id ORDER BY sale_date) AS gap
    FROM ($day_totals)
    JOIN (SELECT branch_id, product_id, min(sale_date) AS first_row FROM sale GROUP BY ALL)
         USING (branch_id, product_id)
    WHERE sold > 0 AND sale_date < DATE '2020-02-06'
)
SELECT branch_id, product_id, count(*)::INT AS selling_days,
       list_reduce(list(sold::DOUBLE ORDER BY sale_date), lambda old, new: old + (new - old) / 10) AS sale_size,
       list_reduce(list(gap::DOUBLE ORDER BY sale_date), lambda old, new: old + (new - old) / 10) AS interval_days,
       sale_size / interval_days AS daily_rate
FROM selling GROUP BY branch_id, product_id, first_row
HAVING count(*) >= 2 AND 2 * count(*) <= DATE '2020-02-06' - first_row
