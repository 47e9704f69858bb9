-- The masked export under the salt 'demo'. Its cipher bytes cannot be stated.
SELECT
    staff_id, department, sha256('demo|' || first_name || '|' || last_name) AS name_hash,
    '***' || regexp_extract(email, '@[^@]*$') AS email_masked,
    regexp_replace(left(phone, -4), '\d', 'X', 'g') || right(phone, 4) AS phone_masked,
    salary AS salary_restored
FROM staff
