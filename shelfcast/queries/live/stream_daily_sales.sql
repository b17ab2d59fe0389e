SELECT sale_date, isodow(sale_date)::INT AS dw, branch_id, product_id, sum(quantity)::BIGINT AS sale_count,
       sum(if(received_at >= sale_date + INTERVAL 27 HOUR, quantity, 0))::BIGINT AS late_count
FROM ($counted_lines) GROUP BY sale_date, branch_id, product_id
