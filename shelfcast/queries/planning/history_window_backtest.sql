WITH tests AS (
    SELECT *, sale_date - ((isodow(sale_date) + 3) % 7)::INT AS origin, unnest([14, 35, 56]) AS window_days
    FROM ($day_totals) WHERE origin >= (SELECT min(sale_date) + 56 FROM sale)
), errors AS (
    SELECT t.product_id, window_days, abs(sold - coalesce(sum(sale_count) // count(sale_count), 0)) AS error
    FROM tests t
    LEFT JOIN sale s ON s.branch_id = t.branch_id AND s.product_id = t.product_id AND s.dw = isodow(t.sale_date)
                    AND s.sale_date BETWEEN origin - window_days AND origin - 1 AND s.sale_count <> 0
    GROUP BY t.sale_date, t.branch_id, t.product_id, window_days, sold
)
SELECT product_id, window_days, count(*) AS test_days, sum(error)::BIGINT AS abs_error,
       row_number() OVER (PARTITION BY product_id ORDER BY sum(error), window_days) = 1 AS is_best
FROM errors GROUP BY product_id, window_days
