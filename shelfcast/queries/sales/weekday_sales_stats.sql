SELECT *, (sum(sale_count) OVER alike // count(*) OVER alike)::INT AS avg_dw_count,
       min(sale_count) OVER alike AS min_dw_count, max(sale_count) OVER alike AS max_dw_count
FROM sale WHERE sale_count <> 0 WINDOW alike AS (PARTITION BY branch_id, product_id, dw)
