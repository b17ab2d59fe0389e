WITH sides AS (
    SELECT branch_id, product_id, stock > greatest(demand, 0) AS gives,
           abs(ceil((greatest(demand, 0) - stock) / count_of_units))::BIGINT AS boxes
    FROM ($round_to_boxes) WHERE boxes > 0
), queued AS (
    SELECT *, sum(boxes) OVER (PARTITION BY product_id, gives ORDER BY boxes DESC, branch_id) AS upto FROM sides
)
SELECT product_id, g.branch_id AS from_branch_id, t.branch_id AS to_branch_id,
       (least(g.upto, t.upto) - greatest(g.upto - g.boxes, t.upto - t.boxes))::BIGINT AS box_count
FROM queued g JOIN queued t USING (product_id) WHERE g.gives AND NOT t.gives AND box_count > 0
