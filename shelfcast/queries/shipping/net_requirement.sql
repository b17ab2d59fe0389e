SELECT branch_id, product_id, demand, coalesce(s.stock, 0) AS stock, demand - coalesce(s.stock, 0) AS need,
       s.stock IS NOT NULL AS has_snapshot
FROM ($horizon_demand) LEFT JOIN ($stock_estimate) s USING (branch_id, product_id)
