WITH added AS ($daily_sales)
SELECT sale_date, dw, branch_id, product_id, sale_count::BIGINT AS sale_count, 'kept' AS outcome
FROM sale ANTI JOIN added USING (sale_date, branch_id, product_id)
UNION ALL
SELECT sale_date, dw, branch_id, product_id, (sale_count + coalesce(earlier, 0))::BIGINT,
       if(earlier IS NULL, 'inserted', 'updated')
FROM added
LEFT JOIN (SELECT sale_date, branch_id, product_id, coalesce(sum(sale_count), 0) AS earlier FROM sale GROUP BY ALL)
     USING (sale_date, branch_id, product_id)
