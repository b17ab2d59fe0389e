SELECT sale_date, branch_id, product_id, sum(sale_count)::BIGINT AS sold
FROM sale WHERE sale_count IS NOT NULL GROUP BY ALL
