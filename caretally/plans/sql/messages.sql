-- Each payment message once.
SELECT DISTINCT * FROM payment_events
