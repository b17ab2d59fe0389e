SELECT branch_id, product_id, count(*)::INT AS day_count, regr_slope(sold, x) AS slope,
       regr_intercept(sold, x) AS start_level, if(min(sold) < max(sold), regr_r2(sold, x), NULL) AS r_squared
FROM (SELECT *, sale_date - DATE '2020-02-06' AS x FROM ($day_totals))
WHERE x BETWEEN -35 AND -1 GROUP BY branch_id, product_id HAVING count(*) >= 3
