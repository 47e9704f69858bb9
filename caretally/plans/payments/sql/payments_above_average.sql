WITH messages AS {{messages}}
SELECT message_id, carrier, amount, (SELECT avg(amount) FROM messages) AS average_amount
FROM messages
WHERE amount * (SELECT count(amount) FROM messages) > (SELECT sum(amount) FROM messages)
