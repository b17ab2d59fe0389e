WITH new_series AS (
    SELECT branch_id, product_id FROM ($ordered_boxes)
    WHERE load_plan_date BETWEEN DATE '2020-02-06' AND DATE '2020-02-12'
    EXCEPT SELECT branch_id, product_id FROM sale WHERE sale_date < DATE '2020-02-06'
), peers AS (
    SELECT product_id, dw, list(mean ORDER BY mean) AS means
    FROM (SELECT branch_id, product_id, dw, sum(sale_count) // count(*) AS mean FROM sale
          WHERE sale_date BETWEEN DATE '2020-01-02' AND DATE '2020-02-05' AND sale_count <> 0 GROUP BY ALL)
    GROUP BY ALL
)
SELECT DATE '2020-02-06' + (dw + 3) % 7 AS sale_plan_date, dw, branch_id, product_id,
       coalesce(len(means), 0) AS peer_count, coalesce(means[(len(means) + 1) // 2], 0)::INT AS sale_plan_count
FROM (SELECT *, unnest(range(1, 8))::INT AS dw FROM new_series) LEFT JOIN peers USING (product_id, dw)
