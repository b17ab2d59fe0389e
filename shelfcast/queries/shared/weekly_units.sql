SELECT sale_date - ((isodow(sale_date) + 3) % 7)::INT AS week_start, branch_id, product_id,
       coalesce(sum(sale_count), 0)::BIGINT AS units
FROM sale GROUP BY ALL
