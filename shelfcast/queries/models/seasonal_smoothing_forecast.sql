WITH RECURSIVE totals AS MATERIALIZED (
    SELECT *, isodow(sale_date) AS dw,
           row_number() OVER (PARTITION BY branch_id, product_id ORDER BY sale_date) AS turn
    FROM ($day_totals) WHERE sale_date < DATE '2020-02-06'
), smoothed (branch_id, product_id, turn, level, effects) AS (
    SELECT branch_id, product_id, turn, sold::DOUBLE, [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] FROM totals WHERE turn = 1
    UNION ALL
    SELECT t.branch_id, t.product_id, t.turn, level + 0.15 * (sold - level - effects[dw]),
           effects[:dw - 1] || [effects[dw] + 0.25 * (sold - level - effects[dw])] || effects[dw + 1:]
    FROM smoothed s JOIN totals t ON t.branch_id = s.branch_id AND t.product_id = s.product_id AND t.turn = s.turn + 1
)
SELECT sale_plan_date, branch_id, product_id, greatest(level + effects[isodow(sale_plan_date)], 0) AS forecast
FROM (SELECT *, DATE '2020-02-06' + unnest(range(7))::INT AS sale_plan_date
      FROM (SELECT * FROM smoothed QUALIFY turn = max(turn) OVER (PARTITION BY branch_id, product_id)))
