SELECT remain_date, branch_id, product_id, min(remain_count) AS counted
FROM remain WHERE remain_count IS NOT NULL GROUP BY ALL
