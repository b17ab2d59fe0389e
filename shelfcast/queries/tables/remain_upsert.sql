WITH winners AS ($newest_counts)
SELECT * FROM winners
UNION ALL
SELECT remain_date, branch_id, product_id, remain_count, NULL
FROM remain ANTI JOIN winners USING (remain_date, branch_id, product_id)
