SELECT branch_id, product_id, remain_date, remain_count, last_sale_date,
       (DATE '2020-02-06' - last_sale_date)::INT AS idle_days, coalesce(planned, 0)::BIGINT AS planned_boxes
FROM ($latest_stock)
LEFT JOIN (SELECT branch_id, product_id, max(sale_date) AS last_sale_date FROM sale
           WHERE sale_count > 0 AND sale_date < DATE '2020-02-06' GROUP BY ALL) USING (branch_id, product_id)
LEFT JOIN (SELECT branch_id, product_id, sum(boxes) AS planned FROM ($ordered_boxes)
           WHERE load_plan_date >= DATE '2020-02-06' GROUP BY ALL) USING (branch_id, product_id)
WHERE remain_count > 0 AND coalesce(idle_days > 14, true)
