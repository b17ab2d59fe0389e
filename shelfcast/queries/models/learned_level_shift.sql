-- The squared distances are least where before² / k + after² / (n - k) is greatest. That is compared
-- as a whole number of 10^-10, finer than two such fractions can differ for histories under a year.
WITH splits AS (
    SELECT *, row_number() OVER by_date - 1 AS k, count(*) OVER series AS n,
           sum(sold) OVER by_date - sold AS before, sum(sold) OVER series - before AS after,
           sum(sold::HUGEINT * sold) OVER series AS squares
    FROM ($day_totals)
    WINDOW series AS (PARTITION BY branch_id, product_id),
           by_date AS (PARTITION BY branch_id, product_id ORDER BY sale_date)
), scored AS (
    SELECT *, before * before * (n - k) + after * after * k AS kept,
           n * squares - (before + after) * (before + after) AS overall
    FROM splits WHERE k >= 7 AND n - k >= 7 AND overall > 0
)
SELECT branch_id, product_id, sale_date AS shift_date, before / k AS mean_before, after / (n - k) AS mean_after,
       1 - ((squares * k * (n - k) - kept) / (k * (n - k))) / (overall / n) AS explained
FROM scored
QUALIFY row_number() OVER (PARTITION BY branch_id, product_id
                           ORDER BY kept * 10000000000 // (k * (n - k)) DESC, sale_date) = 1
