SELECT branch_id, product_id, stock, min(sale_plan_date) FILTER (balance < 0) AS run_out_date,
       min(balance)::BIGINT AS lowest_balance, arg_max(balance, sale_plan_date)::BIGINT AS closing_balance
FROM (SELECT d.*, stock + sum(coalesce(boxes, 0) * count_of_units - planned)
                          OVER (PARTITION BY d.branch_id, d.product_id ORDER BY sale_plan_date) AS balance
      FROM ($planned_week) d
      LEFT JOIN ($ordered_boxes) o ON o.branch_id = d.branch_id AND o.product_id = d.product_id
                                  AND load_plan_date = sale_plan_date)
GROUP BY ALL
