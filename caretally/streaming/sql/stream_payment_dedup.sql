SELECT message_id, claim_id, account, carrier, posted_at, enqueued_at, amount FROM {{messages}}
