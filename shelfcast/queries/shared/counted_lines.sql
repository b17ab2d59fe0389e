SELECT DISTINCT *, sold_at::DATE AS sale_date
FROM till_line WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND sold_at IS NOT NULL
