-- Every call writes its rows; a row survives unless a later call covers it.
WITH calls AS (SELECT * FROM ($accepted_calls) WHERE job = 'plan'),
covered AS (
    SELECT s.*, call_id, turn, first_date, first_analyze_date
    FROM (SELECT branch_id, product_id FROM sale UNION SELECT branch_id, product_id FROM stored_sales_plan) s
    JOIN calls c ON coalesce(c.branch_id = s.branch_id, true) AND coalesce(c.product_id = s.product_id, true)
), days AS (SELECT *, first_date + unnest(range(7))::INT AS sale_plan_date FROM covered),
written AS (
    SELECT *, NULL::BIGINT AS call_id, 0 AS turn FROM stored_sales_plan
    UNION ALL
    SELECT sale_plan_date, isodow(sale_plan_date)::INT, branch_id, product_id,
           coalesce(sum(sale_count) FILTER (dw = isodow(sale_plan_date) AND sale_count <> 0)
                    // count(*) FILTER (dw = isodow(sale_plan_date) AND sale_count <> 0), 0)::INT, call_id, turn
    FROM days JOIN sale USING (branch_id, product_id)
    WHERE sale_date < first_date AND coalesce(sale_date >= first_analyze_date, true)
    GROUP BY sale_plan_date, branch_id, product_id, call_id, turn
)
SELECT * EXCLUDE (turn) FROM written w
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.branch_id = w.branch_id AND d.product_id = w.product_id
                                         AND d.sale_plan_date = w.sale_plan_date AND d.turn > w.turn)
