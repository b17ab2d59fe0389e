SELECT message_id, m.branch_id, m.product_id, m.received_at, min(sold_at) AS first_sold_at,
       (epoch_us(min(sold_at)) - epoch_us(m.received_at)) // 1000000 AS wait_seconds
FROM stock_message m
LEFT JOIN till_line l ON l.branch_id = m.branch_id AND l.product_id = m.product_id AND quantity > 0
                     AND sold_at > m.received_at AND sold_at <= m.received_at + INTERVAL 24 HOUR
WHERE remain_count = 0 AND m.product_id IS NOT NULL
GROUP BY message_id, m.branch_id, m.product_id, m.received_at
