WITH means AS (
    SELECT branch_id, product_id, dw, is_new, sum(sale_count) // count(*) AS mean
    FROM (SELECT *, false AS is_new FROM sale UNION ALL BY NAME SELECT *, true AS is_new FROM ($sale_booking_merge))
    WHERE sale_date BETWEEN DATE '2020-01-09' AND DATE '2020-02-12' AND sale_count <> 0 AND dw BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT DATE '2020-02-13' + (dw + 3) % 7 AS sale_plan_date, branch_id, product_id,
       coalesce(max(mean) FILTER (NOT is_new), 0)::BIGINT AS old_count,
       coalesce(max(mean) FILTER (is_new), 0)::BIGINT AS new_count
FROM means GROUP BY dw, branch_id, product_id HAVING old_count <> new_count
