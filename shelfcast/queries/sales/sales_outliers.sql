WITH centred AS (
    SELECT sale_date, branch_id, product_id, sale_count, median(sale_count::DOUBLE) OVER alike AS median_count
    FROM sale WHERE sale_count <> 0
    WINDOW alike AS (PARTITION BY branch_id, product_id, isodow(sale_date)) QUALIFY count(*) OVER alike >= 5
)
SELECT *, median(abs(sale_count - median_count))
          OVER (PARTITION BY branch_id, product_id, isodow(sale_date)) AS deviation
FROM centred QUALIFY abs(sale_count - median_count) > 5 * greatest(deviation, 1)
