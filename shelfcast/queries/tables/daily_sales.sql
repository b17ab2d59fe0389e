SELECT sale_date, isodow(sale_date)::INT AS dw, branch_id, product_id, sum(quantity)::BIGINT AS sale_count
FROM ($counted_lines) GROUP BY ALL
