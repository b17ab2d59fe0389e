SELECT branch_id, product_id, dw, count(*) AS sale_days, sum(sale_count)::BIGINT AS total_count,
       (total_count // sale_days)::INT AS avg_dw_count, min(sale_count) AS min_dw_count, max(sale_count) AS max_dw_count
FROM sale WHERE sale_count <> 0 GROUP BY branch_id, product_id, dw
