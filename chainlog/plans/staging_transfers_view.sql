SELECT from_address, to_address, amount::VARCHAR AS amount
FROM decoded_events
