WITH series AS (
    SELECT branch_id, product_id, sum(sold) AS units, stddev_pop(sold) / avg(sold) AS variation,
           count(*) * sum(sold::HUGEINT * sold) AS squares
    FROM ($day_totals) GROUP BY ALL HAVING sum(sold) > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(units) OVER best_first - units AS ahead,
           sum(units) OVER (PARTITION BY branch_id) AS store_units
    FROM series WINDOW best_first AS (PARTITION BY branch_id ORDER BY units DESC, product_id)
)
SELECT branch_id, product_id, units::BIGINT AS units, place::INT AS volume_rank,
       CASE WHEN 5 * ahead < 4 * store_units THEN 'A' WHEN 20 * ahead < 19 * store_units THEN 'B' ELSE 'C' END AS abc,
       variation,
       CASE WHEN 4 * squares <= 5 * units * units THEN 'X'
            WHEN squares <= 2 * units * units THEN 'Y' ELSE 'Z' END AS xyz
FROM ranked
