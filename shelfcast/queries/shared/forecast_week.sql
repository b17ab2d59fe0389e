-- The week of 2020-02-06 forecast from the 35 days before.
WITH history AS (SELECT * FROM sale WHERE sale_date BETWEEN DATE '2020-01-02' AND DATE '2020-02-05'),
days AS (
    SELECT branch_id, product_id, DATE '2020-02-06' + unnest(range(7))::INT AS sale_plan_date
    FROM (SELECT DISTINCT branch_id, product_id FROM history)
)
SELECT sale_plan_date, isodow(sale_plan_date)::INT AS dw, d.branch_id, d.product_id,
       coalesce(sum(sale_count) // count(sale_count), 0)::INT AS sale_plan_count,
       coalesce(min(sale_count), 0) AS lowest, coalesce(max(sale_count), 0) AS highest
FROM days d
LEFT JOIN history h ON h.branch_id = d.branch_id AND h.product_id = d.product_id
                   AND h.dw = isodow(sale_plan_date) AND h.sale_count <> 0
GROUP BY sale_plan_date, d.branch_id, d.product_id
