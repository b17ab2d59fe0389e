WITH intervals AS (
    SELECT branch_id, product_id, lag(remain_date) OVER by_date AS from_date, remain_date AS to_date,
           lag(counted) OVER by_date AS opening, counted AS closing, count_of_units
    FROM ($snapshots) JOIN ($box_sizes) USING (product_id)
    WINDOW by_date AS (PARTITION BY branch_id, product_id ORDER BY remain_date)
), moves AS (
    SELECT *, sale_date AS day FROM sale UNION ALL BY NAME SELECT *, load_plan_date AS day FROM ($ordered_boxes)
)
SELECT i.branch_id, i.product_id, from_date, to_date, opening, closing,
       coalesce(sum(boxes * count_of_units), 0)::BIGINT AS shipped_units,
       coalesce(sum(sale_count), 0)::BIGINT AS sold_units,
       closing - (opening + shipped_units - sold_units) AS unexplained
FROM intervals i
LEFT JOIN moves m ON m.branch_id = i.branch_id AND m.product_id = i.product_id AND day > from_date AND day <= to_date
GROUP BY i.branch_id, i.product_id, from_date, to_date, opening, closing HAVING unexplained <> 0
