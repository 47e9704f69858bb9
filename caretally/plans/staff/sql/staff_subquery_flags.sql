SELECT
    staff_id,
    department IN (SELECT department FROM staff WHERE manager_id = s.staff_id) AS in_report_departments,
    department NOT IN (SELECT department FROM staff WHERE manager_id = s.staff_id) AS not_in_report_departments,
    salary > ANY (SELECT salary FROM staff WHERE manager_id = s.staff_id) AS earns_above_any,
    salary > ALL (SELECT salary FROM staff WHERE manager_id = s.staff_id) AS earns_above_all
FROM staff s
