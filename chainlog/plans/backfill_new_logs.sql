SELECT (SELECT coalesce(max(id), 0) FROM raw_events)
        + row_number() OVER (ORDER BY block_number, log_index, transaction_hash) AS id,
    contract_address, block_number, transaction_hash, log_index, event_signature, topics, raw_data
FROM messages ANTI JOIN raw_events USING (transaction_hash, log_index)
WHERE is_valid AND copy_no = 1
