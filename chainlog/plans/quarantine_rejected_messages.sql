SELECT msg_partition, msg_offset,
    CASE WHEN log IS NULL THEN 'not_object'
        WHEN NOT is_valid THEN 'missing_field'
        WHEN stored_id IS NOT NULL THEN 'already_stored'
        ELSE 'repeated' END AS reason,
    CASE WHEN reason = 'missing_field' THEN concat_ws(',',
        if(contract_address IS NULL, 'contract_address', NULL),
        if(block_number IS NULL, 'block_number', NULL),
        if(transaction_hash IS NULL, 'transaction_hash', NULL)
    ) END AS missing_columns,
    transaction_hash, log_index
FROM messages
LEFT JOIN (SELECT transaction_hash, log_index, id AS stored_id FROM raw_events) USING (transaction_hash, log_index)
WHERE NOT is_valid OR stored_id IS NOT NULL OR copy_no > 1
