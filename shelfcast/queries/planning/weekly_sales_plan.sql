$sales_plan
