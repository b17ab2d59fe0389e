WITH counts AS ($snapshots),
spells AS (
    SELECT branch_id, product_id, min(remain_date) AS spell_start, max(remain_date) AS spell_end,
           count(*)::INT AS spell_days
    FROM (SELECT *, row_number() OVER (PARTITION BY branch_id, product_id ORDER BY remain_date) AS turn
          FROM counts WHERE counted <= 0)
    GROUP BY branch_id, product_id, remain_date - turn::INT
)
SELECT *, (SELECT min(remain_date) FROM counts c WHERE c.branch_id = s.branch_id AND c.product_id = s.product_id
                                                   AND counted > 0 AND remain_date > spell_end) AS back_date
FROM spells s
