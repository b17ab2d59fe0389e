SELECT stock_date AS load_plan_date, centre_id, product_id, greatest(min(on_hand_boxes), 0) AS held
FROM centre_stock GROUP BY ALL
