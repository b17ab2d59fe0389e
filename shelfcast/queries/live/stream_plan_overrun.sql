SELECT sale_date, l.branch_id, l.product_id, planned AS planned_units, max(so_far)::BIGINT AS sold_units,
       min(sold_at) AS crossed_at
FROM (SELECT *, sum(quantity) OVER (PARTITION BY sale_date, branch_id, product_id ORDER BY sold_at) AS so_far
      FROM ($counted_lines) WHERE quantity > 0) l
JOIN ($planned_units) p ON p.branch_id = l.branch_id AND p.product_id = l.product_id AND sale_plan_date = sale_date
WHERE planned > 0 AND 2 * so_far > 3 * planned GROUP BY ALL
