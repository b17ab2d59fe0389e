WITH daily AS (
    SELECT 'sale' AS table_name, sale_date AS day, branch_id, product_id, sale_count AS units,
           dw IS NULL AS lacks_dw, dw <> isodow(sale_date) AS is_bad FROM sale
    UNION ALL SELECT 'remain', remain_date, branch_id, product_id, remain_count, false, remain_count < 0 FROM remain
    UNION ALL SELECT 'stored_sales_plan', sale_plan_date, branch_id, product_id, sale_plan_count,
                     dw IS NULL, dw <> isodow(sale_plan_date) FROM stored_sales_plan
    UNION ALL SELECT 'stored_load_plan', load_plan_date, branch_id, product_id, load_plan_box_count,
                     false, load_plan_box_count < 0 FROM stored_load_plan
), faults AS (
    SELECT *, CASE WHEN lacks_dw OR day IS NULL OR branch_id IS NULL OR product_id IS NULL OR units IS NULL
                        THEN 'null_value'
                   WHEN is_bad THEN 'bad_value'
                   WHEN branch_id NOT IN (SELECT branch_id FROM branch)
                     OR product_id NOT IN (SELECT product_id FROM product) THEN 'unknown_id' END AS fault
    FROM daily
), verdicts AS (
    SELECT table_name, coalesce(fault, CASE WHEN min(units) OVER same_key < max(units) OVER same_key THEN 'conflict'
                                            WHEN row_number() OVER same_key = 1 THEN 'loaded'
                                            ELSE 'repeat' END) AS verdict
    FROM faults WINDOW same_key AS (PARTITION BY table_name, fault, day, branch_id, product_id)
    UNION ALL SELECT 'branch', if(name IS NULL, 'null_value', 'loaded') FROM branch
    UNION ALL SELECT 'box_type', CASE WHEN count_of_units IS NULL THEN 'null_value'
                                      WHEN count_of_units < 1 THEN 'bad_value' ELSE 'loaded' END FROM box_type
    UNION ALL SELECT 'product', CASE WHEN name IS NULL OR box_type_id IS NULL THEN 'null_value'
                                     WHEN box_type_id NOT IN (SELECT box_type_id FROM box_type) THEN 'unknown_id'
                                     ELSE 'loaded' END FROM product
)
SELECT table_name, verdict, count(*) AS row_count FROM verdicts GROUP BY ALL
