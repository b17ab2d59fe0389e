SELECT capacity_date AS load_plan_date, centre_id, greatest(min(limit_boxes), 0) AS room
FROM centre_capacity GROUP BY ALL
