WITH history AS (SELECT * FROM sale WHERE sale_date < DATE '2020-02-06' AND (product_id = 6 OR branch_id = 3)),
days AS (
    SELECT branch_id, product_id, DATE '2020-02-06' + unnest(range(7))::INT AS sale_plan_date
    FROM (SELECT DISTINCT branch_id, product_id FROM history)
)
SELECT * FROM stored_sales_plan
WHERE NOT (sale_plan_date BETWEEN DATE '2020-02-06' AND DATE '2020-02-12' AND (product_id = 6 OR branch_id = 3))
UNION ALL
SELECT sale_plan_date, isodow(sale_plan_date)::INT, d.branch_id, d.product_id,
       coalesce(sum(sale_count) // count(sale_count), 0)::INT
FROM days d
LEFT JOIN history h ON h.branch_id = d.branch_id AND h.product_id = d.product_id
                   AND h.dw = isodow(sale_plan_date) AND h.sale_count <> 0
GROUP BY sale_plan_date, d.branch_id, d.product_id
