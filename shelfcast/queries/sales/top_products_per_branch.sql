WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start, branch_id ORDER BY units DESC, product_id))::INT AS place
    FROM ($weekly_units) WHERE units > 0
)
SELECT w.week_start, w.branch_id, w.place, w.product_id, w.units, earlier.place AS previous_place
FROM placed w
LEFT JOIN placed earlier ON earlier.branch_id = w.branch_id AND earlier.product_id = w.product_id
                        AND earlier.week_start = w.week_start - 7
WHERE w.place <= 5
