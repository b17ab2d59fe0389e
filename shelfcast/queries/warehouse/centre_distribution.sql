-- The rows of each choice are all that was granted so far, and with a null centre what is still open.
WITH RECURSIVE routes AS ($ranked_routes),
so_far (choice, load_plan_date, branch_id, product_id, centre_id, boxes) AS (
    SELECT 1, load_plan_date, branch_id, product_id, NULL::BIGINT, boxes::HUGEINT
    FROM ($ordered_boxes) SEMI JOIN branch USING (branch_id) SEMI JOIN ($box_sizes) USING (product_id)
    UNION ALL (
        WITH state AS (FROM so_far WHERE choice <= (SELECT max(choice) FROM routes)),
        taken AS (SELECT load_plan_date, centre_id, product_id, sum(boxes) AS taken FROM state GROUP BY ALL),
        loaded AS (SELECT load_plan_date, centre_id, sum(boxes) AS loaded FROM state GROUP BY ALL),
        asks AS (
            SELECT *, sum(boxes) OVER (PARTITION BY load_plan_date, centre_id, product_id) AS asked,
                   least(asked, coalesce(held - coalesce(taken, 0), 0)) AS on_shelf
            FROM (SELECT * EXCLUDE centre_id FROM state WHERE centre_id IS NULL)
            LEFT JOIN routes USING (branch_id, choice)
            LEFT JOIN ($centre_shelves) USING (load_plan_date, centre_id, product_id)
            LEFT JOIN taken USING (load_plan_date, centre_id, product_id)),
        in_stock AS (
            SELECT *, on_shelf * boxes // asked + (
                       row_number() OVER (shelf ORDER BY on_shelf * boxes % asked DESC, branch_id)
                       <= on_shelf - sum(on_shelf * boxes // asked) OVER shelf)::INT AS picked
            FROM asks WINDOW shelf AS (PARTITION BY load_plan_date, centre_id, product_id)),
        at_dock AS (
            SELECT *, greatest(sum(picked) OVER dock, 1) AS waiting,
                   least(sum(picked) OVER dock, coalesce(room - coalesce(loaded, 0), 0)) AS sendable
            FROM in_stock
            LEFT JOIN ($centre_docks) USING (load_plan_date, centre_id)
            LEFT JOIN loaded USING (load_plan_date, centre_id)
            WINDOW dock AS (PARTITION BY load_plan_date, centre_id)),
        answers AS (
            SELECT *, sendable * picked // waiting + (
                       row_number() OVER (dock ORDER BY sendable * picked % waiting DESC, branch_id, product_id)
                       <= sendable - sum(sendable * picked // waiting) OVER dock)::INT AS granted
            FROM at_dock WINDOW dock AS (PARTITION BY load_plan_date, centre_id))
        SELECT choice + 1, * EXCLUDE choice
        FROM (FROM state WHERE centre_id IS NOT NULL
              UNION ALL SELECT choice, load_plan_date, branch_id, product_id, centre_id, granted FROM answers
              UNION ALL SELECT choice, load_plan_date, branch_id, product_id, NULL, boxes - granted FROM answers)
        WHERE boxes > 0))
SELECT load_plan_date, branch_id, product_id, centre_id, boxes::BIGINT AS box_count,
       box_count * count_of_units AS unit_count
FROM so_far JOIN ($box_sizes) USING (product_id)
WHERE choice = (SELECT max(choice) FROM so_far)
