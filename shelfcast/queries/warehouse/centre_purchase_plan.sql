WITH homes AS (
    SELECT branch_id, first(centre_id ORDER BY distance_km, centre_id) AS centre_id
    FROM centre_route SEMI JOIN centre USING (centre_id) WHERE distance_km IS NOT NULL GROUP BY ALL),
orders AS (
    FROM ($ordered_boxes) JOIN ($box_sizes) USING (product_id) LEFT JOIN homes USING (branch_id)
    WHERE load_plan_date BETWEEN '2020-02-06' AND '2020-02-12'),
stock AS (
    SELECT centre_id, product_id, first(on_hand_boxes ORDER BY stock_date DESC, on_hand_boxes) AS held
    FROM centre_stock WHERE stock_date <= '2020-02-06' AND on_hand_boxes IS NOT NULL GROUP BY ALL),
days AS (
    SELECT day, centre_id, product_id, count_of_units, sum(if(load_plan_date = day, boxes, 0))::BIGINT AS ordered,
           greatest(max(held) - sum(if(load_plan_date < day, boxes, 0)), 0)::BIGINT AS opening
    FROM (SELECT *, DATE '2020-02-06' + unnest(range(7))::INT AS day FROM orders)
    LEFT JOIN stock USING (centre_id, product_id) GROUP BY ALL)
SELECT day AS load_plan_date, centre_id, product_id, opening AS opening_boxes, ordered AS ordered_boxes,
       greatest(ordered - opening, 0) AS purchase_boxes, purchase_boxes * count_of_units AS purchase_units,
       greatest(opening - ordered, 0) AS closing_boxes
FROM days
