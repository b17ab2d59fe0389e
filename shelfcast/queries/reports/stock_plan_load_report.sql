WITH figures (comment, date, branch_id, product_id, count, box_count) AS (
    SELECT 'planned_shipment', load_plan_date, branch_id, product_id, unit_count, load_plan_box_count
    FROM ($shipment_units)
    UNION ALL SELECT 'on_hand_stock', remain_date, branch_id, product_id, remain_count, NULL FROM remain
    UNION ALL SELECT 'predicted_sale', sale_plan_date, branch_id, product_id, sale_plan_count, NULL
              FROM stored_sales_plan WHERE sale_plan_date BETWEEN DATE '2020-02-06' AND DATE '2020-02-08'
)
SELECT DISTINCT comment, b.name AS branch, p.name AS product, date, count, box_count
FROM figures JOIN branch b USING (branch_id) JOIN product p USING (product_id)
WHERE product_id = 2
