WITH history AS (SELECT * FROM sale WHERE sale_date > (SELECT max(sale_date) - 35 FROM sale)),
days AS (
    SELECT *, (SELECT max(sale_date) FROM sale) + unnest(range(1, 8))::INT AS sale_plan_date
    FROM (SELECT DISTINCT branch_id, product_id FROM history)
)
SELECT sale_plan_date, isodow(sale_plan_date)::INT AS dw, d.branch_id, d.product_id,
       coalesce(sum(sale_count) // count(sale_count), 0)::INT AS sale_plan_count
FROM days d
LEFT JOIN history h ON h.branch_id = d.branch_id AND h.product_id = d.product_id
                   AND h.dw = isodow(sale_plan_date) AND h.sale_count <> 0
GROUP BY sale_plan_date, d.branch_id, d.product_id
