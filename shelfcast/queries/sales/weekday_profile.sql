SELECT branch_id, product_id,
       max(mean) FILTER (dw = 1) AS mon, max(mean) FILTER (dw = 2) AS tue, max(mean) FILTER (dw = 3) AS wed,
       max(mean) FILTER (dw = 4) AS thu, max(mean) FILTER (dw = 5) AS fri, max(mean) FILTER (dw = 6) AS sat,
       max(mean) FILTER (dw = 7) AS sun, first(dw ORDER BY mean DESC, dw) AS peak_dw
FROM (SELECT *, avg_dw_count AS mean FROM ($sales_summary)) WHERE dw BETWEEN 1 AND 7 GROUP BY ALL
