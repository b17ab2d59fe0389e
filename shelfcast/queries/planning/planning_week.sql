SELECT *, isodow(sale_plan_date)::INT AS dw
FROM (SELECT call_id, first_date + unnest(range(7))::INT AS sale_plan_date
      FROM ($plan_call_validation) WHERE job = 'plan' AND first_date IS NOT NULL)
