WITH days AS ($readable_days)
SELECT call_id,
       if(lower(trim(job_name, ' ')) IN ('plan', 'load'), lower(trim(job_name, ' ')), NULL) AS job,
       planned.day AS first_date, analyzed.day AS first_analyze_date,
       CASE WHEN job IS NULL THEN 'unknown_job'
            WHEN first_date IS NULL THEN 'bad_first_day'
            WHEN job = 'plan' AND first_analyze_day IS NOT NULL
                 AND (first_analyze_date IS NULL OR first_analyze_date >= first_date) THEN 'bad_history'
            WHEN job = 'load' AND (day_count IS NULL OR day_count < 1) THEN 'bad_day_count'
            ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'ok' THEN 0 WHEN 'unknown_job' THEN 1 WHEN 'bad_first_day' THEN 2
                    WHEN 'bad_history' THEN 3 ELSE 4 END AS return_code
FROM plan_call
LEFT JOIN days planned ON planned.text = first_day
LEFT JOIN days analyzed ON analyzed.text = first_analyze_day
