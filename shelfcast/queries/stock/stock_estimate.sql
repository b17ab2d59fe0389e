SELECT r.branch_id, r.product_id, remain_date, coalesce(sum(sale_count), 0)::BIGINT AS sold_since,
       greatest(remain_count - sold_since, 0) AS stock
FROM ($latest_stock) r
LEFT JOIN sale s ON s.branch_id = r.branch_id AND s.product_id = r.product_id
                AND sale_date > remain_date AND sale_date < DATE '2020-02-06'
GROUP BY r.branch_id, r.product_id, remain_date, remain_count
