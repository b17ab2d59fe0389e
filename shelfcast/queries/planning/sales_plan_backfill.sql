WITH history AS (
    SELECT * FROM (SELECT *, sale_date + unnest(range(1, 36))::INT AS first_plan_day FROM sale)
    WHERE isodow(first_plan_day) = 4 AND first_plan_day <= (SELECT max(sale_date) + 1 FROM sale)
), days AS (
    SELECT *, first_plan_day + unnest(range(7))::INT AS sale_plan_date
    FROM (SELECT DISTINCT first_plan_day, branch_id, product_id FROM history)
)
SELECT d.first_plan_day, sale_plan_date, isodow(sale_plan_date)::INT AS dw, d.branch_id, d.product_id,
       coalesce(sum(sale_count) // count(sale_count), 0)::INT AS sale_plan_count, count(sale_count) AS basis_rows
FROM days d
LEFT JOIN history h ON h.first_plan_day = d.first_plan_day AND h.branch_id = d.branch_id
                   AND h.product_id = d.product_id AND h.dw = isodow(sale_plan_date) AND h.sale_count <> 0
GROUP BY d.first_plan_day, sale_plan_date, d.branch_id, d.product_id
