WITH paid AS (SELECT staff_id, department, salary FROM staff WHERE salary IS NOT NULL)
SELECT 'highest' AS side, * FROM paid QUALIFY dense_rank() OVER (PARTITION BY department ORDER BY salary DESC) = 2
UNION ALL
SELECT 'lowest', * FROM paid QUALIFY dense_rank() OVER (PARTITION BY department ORDER BY salary) = 2
