SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS turn
FROM plan_call JOIN ($plan_call_validation) USING (call_id) WHERE verdict = 'ok'
