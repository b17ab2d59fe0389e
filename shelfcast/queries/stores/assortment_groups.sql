WITH RECURSIVE carried AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY branch_id) AS size
    FROM (SELECT DISTINCT branch_id, product_id FROM sale JOIN branch USING (branch_id) WHERE sale_count > 0)
), links AS MATERIALIZED (
    SELECT a.branch_id AS one, b.branch_id AS other FROM carried a JOIN carried b USING (product_id)
    GROUP BY a.branch_id, b.branch_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach (branch_id, reached) AS (
    SELECT branch_id, branch_id FROM branch UNION SELECT branch_id, other FROM reach JOIN links ON one = reached
)
SELECT branch_id, (SELECT count(*) FROM carried c WHERE c.branch_id = reach.branch_id) AS product_count,
       min(reached) AS group_id, count(*) AS group_size
FROM reach GROUP BY branch_id
