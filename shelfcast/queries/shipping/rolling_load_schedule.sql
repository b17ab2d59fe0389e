WITH RECURSIVE days AS MATERIALIZED ($planned_week),
schedule (load_plan_date, branch_id, product_id, opening_stock, demand, box_count, closing_stock) AS (
    SELECT DISTINCT DATE '2020-02-05', branch_id, product_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, stock FROM days
    UNION ALL
    SELECT sale_plan_date, d.branch_id, d.product_id, closing_stock, greatest(planned, 0) AS wanted,
           greatest(ceil((wanted - closing_stock) / count_of_units), 0)::BIGINT AS sent,
           closing_stock + sent * count_of_units - wanted
    FROM schedule s
    JOIN days d ON d.branch_id = s.branch_id AND d.product_id = s.product_id AND sale_plan_date = load_plan_date + 1
)
SELECT * FROM schedule WHERE load_plan_date >= DATE '2020-02-06'
