SELECT sale_plan_date, dw, branch_id, product_id, sale_plan_count FROM ($forecast_week)
