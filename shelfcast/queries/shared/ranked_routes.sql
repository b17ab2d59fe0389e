-- Each store's centres, numbered from the nearest.
SELECT branch_id, centre_id, min(distance_km) AS distance,
       row_number() OVER (PARTITION BY branch_id ORDER BY min(distance_km), centre_id) AS choice
FROM centre_route SEMI JOIN centre USING (centre_id) WHERE distance_km IS NOT NULL GROUP BY branch_id, centre_id
