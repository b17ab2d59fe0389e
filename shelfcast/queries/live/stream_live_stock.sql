SELECT c.branch_id, c.product_id, remain_date, remain_count, coalesce(sum(quantity), 0)::BIGINT AS sold_since,
       greatest(remain_count - sold_since, 0) AS stock
FROM (SELECT * FROM ($newest_counts) QUALIFY remain_date = max(remain_date) OVER (PARTITION BY branch_id, product_id)) c
LEFT JOIN ($counted_lines) l ON l.branch_id = c.branch_id AND l.product_id = c.product_id AND sale_date > remain_date
GROUP BY c.branch_id, c.product_id, remain_date, remain_count
