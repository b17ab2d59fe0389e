WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS receipts
    FROM (SELECT DISTINCT receipt_id, product_id FROM till_line WHERE product_id IS NOT NULL AND quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.receipts AS receipts_a, b.receipts AS receipts_b,
       count(*) * (SELECT count(DISTINCT receipt_id) FROM held) / (a.receipts * b.receipts) AS lift
FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.receipts, b.receipts HAVING count(*) >= 5
