-- Seven rows for each shippable series with a plan in the week of 2020-02-06.
SELECT d.*, count_of_units, coalesce(stock, 0) AS stock, coalesce(planned, 0) AS planned
FROM (SELECT branch_id, product_id, DATE '2020-02-06' + unnest(range(7))::INT AS sale_plan_date
      FROM (SELECT DISTINCT branch_id, product_id FROM stored_sales_plan
            WHERE sale_plan_date BETWEEN DATE '2020-02-06' AND DATE '2020-02-12')) d
JOIN ($box_sizes) USING (product_id)
LEFT JOIN ($stock_estimate) USING (branch_id, product_id)
LEFT JOIN ($planned_units) USING (sale_plan_date, branch_id, product_id)
