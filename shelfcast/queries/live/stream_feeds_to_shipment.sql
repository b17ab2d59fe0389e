WITH lines AS (SELECT sale_date, branch_id, product_id, quantity AS sale_count FROM ($counted_lines)),
booked AS (
    FROM sale ANTI JOIN lines USING (sale_date, branch_id, product_id)
    UNION ALL BY NAME
    SELECT sale_date, isodow(sale_date) AS dw, branch_id, product_id, sum(sale_count)::BIGINT AS sale_count
    FROM (FROM lines UNION ALL BY NAME FROM sale SEMI JOIN lines USING (sale_date, branch_id, product_id)) GROUP BY ALL),
dated AS (SELECT *, max(sale_date) OVER () + 1 AS day FROM booked),
means AS (
    SELECT day, branch_id, product_id, dw, sum(sale_count) // nullif(count_if(sale_count <> 0), 0) AS mean
    FROM dated WHERE sale_date >= day - 35 GROUP BY ALL),
demands AS (
    SELECT day, branch_id, product_id,
           coalesce(sum(mean) FILTER (dw IN (isodow(day), isodow(day + 1), isodow(day + 2))), 0)::BIGINT AS demand
    FROM means GROUP BY ALL),
counts AS (
    FROM (FROM remain UNION ALL BY NAME FROM ($newest_counts))
    WHERE remain_count IS NOT NULL AND remain_date <= (SELECT max(sale_date) FROM booked)
    QUALIFY row_number() OVER (
        PARTITION BY branch_id, product_id ORDER BY remain_date DESC, message_id NULLS LAST, remain_count) = 1),
stocks AS (
    SELECT branch_id, product_id,
           max(remain_count) - coalesce(sum(sale_count) FILTER (sale_date > remain_date), 0) AS left_over
    FROM counts JOIN booked USING (branch_id, product_id) GROUP BY ALL)
SELECT day AS load_plan_date, branch_id, product_id, demand, greatest(left_over, 0)::BIGINT AS stock,
       (greatest(demand - stock, 0) + count_of_units - 1) // count_of_units AS box_count
FROM demands JOIN ($box_sizes) USING (product_id) LEFT JOIN stocks USING (branch_id, product_id)
