-- What the JSON export must read back as. The layout of its text cannot be stated.
SELECT staff_id, first_name, last_name, salary, hired_on, languages, address FROM staff
