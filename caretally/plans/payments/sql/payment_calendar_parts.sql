-- The calendar fields of each payment. The time of the run cannot be stated.
SELECT
    message_id, year(posted_at)::INT AS posted_year, month(posted_at)::INT AS posted_month,
    day(posted_at)::INT AS posted_day, hour(posted_at)::INT AS posted_hour,
    (microsecond(posted_at) % 1000000)::INT AS posted_micros, strftime(posted_at, '%m-%d-%y') AS posted_text,
    posted_at + INTERVAL 10 DAYS AS plus_10_days, posted_at - INTERVAL 1 MONTH AS minus_1_month,
    floor((epoch_us(enqueued_at) - epoch_us(posted_at)) / 86400000000)::INT AS elapsed_days,
    (enqueued_at::DATE - posted_at::DATE)::INT AS days_crossed,
    date_diff('month', posted_at, enqueued_at)::INT AS months_crossed
FROM {{messages}}
WHERE posted_at IS NOT NULL
