-- Each day of each call, against every later call of its job whose scope holds all of its own.
WITH days AS (SELECT *, first_date + unnest(range(if(job = 'plan', 7, 1)))::INT AS claimed FROM ($accepted_calls)),
rivals AS (
    SELECT d.call_id, d.job, d.claimed, max(later.turn) AS rival_turn, arg_max(later.call_id, later.turn) AS rival
    FROM days d LEFT JOIN days later
      ON later.job = d.job AND later.claimed = d.claimed AND later.turn > d.turn
     AND (later.branch_id IS NULL OR later.branch_id = d.branch_id)
     AND (later.product_id IS NULL OR later.product_id = d.product_id)
    GROUP BY ALL
)
SELECT call_id, job, count(*) AS days_claimed, count(rival) AS days_overridden,
       arg_max(rival, rival_turn) AS overridden_by,
       CASE days_overridden WHEN 0 THEN 'standing' WHEN days_claimed THEN 'overridden'
            ELSE 'partly_overridden' END AS outcome
FROM rivals GROUP BY call_id, job
