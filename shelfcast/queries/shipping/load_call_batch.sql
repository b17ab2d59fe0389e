-- Every call writes its rows; a row survives unless a later call covers it.
WITH covered AS (
    SELECT s.*, call_id, turn, first_date, day_count
    FROM (SELECT branch_id, product_id FROM stored_sales_plan
          UNION SELECT branch_id, product_id FROM stored_load_plan) s
    JOIN (SELECT * FROM ($accepted_calls) WHERE job = 'load') c
      ON coalesce(c.branch_id = s.branch_id, true) AND coalesce(c.product_id = s.product_id, true)
), demands AS (
    SELECT first_date, branch_id, product_id, call_id, turn, coalesce(sum(sale_plan_count), 0) AS demand
    FROM covered JOIN stored_sales_plan USING (branch_id, product_id)
    WHERE sale_plan_date >= first_date AND sale_plan_date - first_date < day_count GROUP BY ALL
), stocks AS (
    SELECT d.*, greatest(counted - coalesce(sum(sale_count), 0), 0) AS stock
    FROM demands d
    ASOF LEFT JOIN ($snapshots) r
         ON r.branch_id = d.branch_id AND r.product_id = d.product_id AND d.first_date > r.remain_date
    LEFT JOIN sale s ON s.branch_id = d.branch_id AND s.product_id = d.product_id
                    AND s.sale_date > r.remain_date AND s.sale_date < d.first_date
    GROUP BY first_date, d.branch_id, d.product_id, call_id, turn, demand, counted
), written AS (
    SELECT *, NULL::BIGINT AS call_id, 0 AS turn FROM stored_load_plan
    UNION ALL
    SELECT first_date, branch_id, product_id, greatest(ceil((demand - stock) / count_of_units), 0)::BIGINT,
           call_id, turn
    FROM stocks JOIN ($box_sizes) USING (product_id)
)
SELECT * EXCLUDE (turn) FROM written w
WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.branch_id = w.branch_id AND c.product_id = w.product_id
                                            AND c.first_date = w.load_plan_date AND c.turn > w.turn)
