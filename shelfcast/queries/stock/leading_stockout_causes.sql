SELECT *, out_days / sum(out_days) OVER subject AS share,
       row_number() OVER (subject ORDER BY out_days DESC, cause)::INT AS place
FROM (SELECT level, if(level = 'branch', branch_id, NULL) AS branch_id,
             if(level = 'product', product_id, NULL) AS product_id,
             cause, count(*) AS out_days, max(out_date) AS last_out_date
      FROM (SELECT *, unnest(['branch', 'product', 'chain']) AS level FROM ($stockout_causes)) GROUP BY ALL)
WINDOW subject AS (PARTITION BY level, branch_id, product_id)
