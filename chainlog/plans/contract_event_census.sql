WITH emitted AS (
    SELECT lower(contract_address) AS contract_address, lower(coalesce(event_signature, '')) AS event_signature,
        if(topics != '', len(string_split(topics, ',')), 0)::INT AS topic_count, transaction_hash, block_number
    FROM raw_events
),
declared AS (
    SELECT lower(event_signature) AS event_signature,
        1 + len(list_filter(inputs, lambda item: item.is_indexed)) AS topic_count,
        arg_min(event_name, abi_id) AS event_name
    FROM event_abis
    GROUP BY 1, 2
)
SELECT contract_address, event_signature, topic_count, event_name,
    count(*) AS events,
    count(DISTINCT lower(transaction_hash)) AS transactions,
    min(block_number) AS first_block,
    max(block_number) AS last_block
FROM emitted LEFT JOIN declared USING (event_signature, topic_count)
GROUP BY ALL
