WITH RECURSIVE plans AS MATERIALIZED ($planned_units), totals AS MATERIALIZED ($day_totals),
replay (day, branch_id, product_id, margin_percent, capacity, boxes, missed, stock) AS (
    SELECT DISTINCT DATE '2020-01-22', branch_id, product_id, unnest([0, 25, 50]), count_of_units::BIGINT,
           0::BIGINT, 0::BIGINT, 0::BIGINT
    FROM plans JOIN ($box_sizes) USING (product_id)
    WHERE sale_plan_date BETWEEN DATE '2020-01-23' AND DATE '2020-02-12'
    UNION ALL
    SELECT day + 1, r.branch_id, r.product_id, margin_percent, capacity,
           greatest(ceil((greatest(planned, 0) * (100 + margin_percent) - 100 * stock) / (100 * capacity)), 0)::BIGINT
               AS sent,
           greatest(greatest(sold, 0) - stock - sent * capacity, 0),
           greatest(stock + sent * capacity - greatest(sold, 0), 0)
    FROM replay r
    LEFT JOIN plans p ON p.branch_id = r.branch_id AND p.product_id = r.product_id AND sale_plan_date = day + 1
    LEFT JOIN totals t ON t.branch_id = r.branch_id AND t.product_id = r.product_id AND sale_date = day + 1
    WHERE day < DATE '2020-02-12'
)
SELECT branch_id, product_id, margin_percent, sum(boxes)::BIGINT AS box_count, sum(missed)::BIGINT AS missed_units,
       (count(*) FILTER (missed > 0))::INT AS short_days, sum(stock)::BIGINT AS held_units,
       arg_max(stock, day) AS closing_stock
FROM replay GROUP BY ALL
