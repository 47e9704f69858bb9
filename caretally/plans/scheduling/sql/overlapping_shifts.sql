WITH booked AS (SELECT * FROM {{timed_shifts}} WHERE shift_start < shift_end)
SELECT
    a.shift_id, b.shift_id AS other_shift_id, full_name,
    date_diff('minute', greatest(a.shift_start, b.shift_start), least(a.shift_end, b.shift_end)) AS overlap_minutes,
    coalesce(a.location_id = b.location_id, false) AS same_site
FROM booked a JOIN booked b USING (full_name)
WHERE a.shift_id < b.shift_id AND a.shift_start < b.shift_end AND b.shift_start < a.shift_end
