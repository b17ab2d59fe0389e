SELECT day AS remain_date, branch_id, product_id, remain_count, message_id
FROM stock_message JOIN ($readable_days) ON text = remain_day
WHERE product_id IS NOT NULL AND remain_count >= 0
QUALIFY row_number() OVER (PARTITION BY day, branch_id, product_id ORDER BY received_at DESC, message_id DESC) = 1
