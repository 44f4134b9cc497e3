SELECT floor(block_number / 7200)::BIGINT AS block_day,
    count(*) AS events,
    count(DISTINCT lower(contract_address)) AS contracts,
    count(DISTINCT lower(transaction_hash)) AS transactions,
    min(block_number) AS first_block,
    max(block_number) AS last_block,
    sum(coalesce(length(raw_data), 0))::BIGINT AS data_chars
FROM raw_events
WHERE id IN (SELECT min(id) FROM raw_events GROUP BY lower(transaction_hash), log_index)
GROUP BY ALL
