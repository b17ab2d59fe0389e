WITH out_days AS (
    SELECT out_date, branch_id, product_id, greatest(evening_before, 0)::BIGINT AS opening_stock,
           coalesce(boxes, 0) * count_of_units AS ordered_units, planned_units, coalesce(sold, 0) AS sold_units
    FROM (SELECT * RENAME remain_date AS out_date FROM ($snapshots) WHERE counted <= 0)
    JOIN (SELECT remain_date + 1 AS out_date, branch_id, product_id, counted AS evening_before FROM ($snapshots))
         USING (out_date, branch_id, product_id)
    JOIN ($box_sizes) USING (product_id)
    LEFT JOIN (SELECT * RENAME sale_date AS out_date FROM ($day_totals)) USING (out_date, branch_id, product_id)
    LEFT JOIN (SELECT * RENAME load_plan_date AS out_date FROM ($ordered_boxes)) USING (out_date, branch_id, product_id)
    LEFT JOIN (SELECT sale_plan_date AS out_date, branch_id, product_id, sum(sale_plan_count)::BIGINT AS planned_units
               FROM stored_sales_plan GROUP BY ALL) USING (out_date, branch_id, product_id)),
in_reach AS (
    SELECT DISTINCT load_plan_date AS out_date, branch_id, product_id, true AS was_held
    FROM ($centre_shelves) JOIN ($ranked_routes) USING (centre_id) WHERE held > 0)
SELECT out_days.*,
       CASE WHEN ordered_units > 0 AND sold_units <= opening_stock THEN if(was_held, 'not_delivered', 'centre_empty')
            WHEN sold_units < opening_stock + ordered_units THEN 'stock_loss'
            WHEN planned_units IS NULL THEN 'no_plan'
            WHEN opening_stock + ordered_units < planned_units THEN 'under_ordered'
            ELSE 'under_forecast' END AS cause
FROM out_days LEFT JOIN in_reach USING (out_date, branch_id, product_id)
