-- The terms that the other statements build on: parsed messages, subscriptions and transfers.
WITH message_objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END::JSON AS log
    FROM (SELECT msg_partition, msg_offset, msg_time, try(decode(msg_value)) AS text FROM topic_messages)
),
message_members AS (
    SELECT *,
        log ->> 'address' AS contract_address,
        log ->> 'transactionHash' AS transaction_hash,
        log ->> 'data' AS raw_data,
        coalesce(log ->> '$.topics[*]', []) AS topic_list,
        try_cast(regexp_extract(log ->> 'blockNumber', '^0[xX][0-9a-fA-F]+$') AS BIGINT) AS block_number,
        coalesce(try_cast(regexp_extract(log ->> 'logIndex', '^0[xX][0-9a-fA-F]+$') AS INT), 0) AS log_index
    FROM message_objects
),
messages AS (
    SELECT *,
        topic_list[1] AS event_signature,
        coalesce(list_aggregate(topic_list, 'string_agg', ','), '') AS topics,
        contract_address IS NOT NULL AND block_number IS NOT NULL AND transaction_hash IS NOT NULL AS is_valid,
        row_number() OVER (
            PARTITION BY is_valid, transaction_hash, log_index ORDER BY msg_time, msg_partition, msg_offset
        ) AS copy_no
    FROM message_members
),
frames AS (
    SELECT *,
        CASE WHEN json_valid(frame) THEN frame END::JSON AS content,
        frame_no = min(frame_no) OVER (PARTITION BY connection_id) AS is_response
    FROM (SELECT DISTINCT * FROM subscription_frames)
),
responses AS (
    SELECT *,
        CASE WHEN json_exists(content, 'error') THEN 'error'
            WHEN json_type(content, 'result') = 'VARCHAR' THEN 'ack' ELSE 'none' END AS status,
        if(status = 'ack', content ->> 'result', NULL) AS subscription_id
    FROM frames
    WHERE is_response
),
decoded_events AS (
    SELECT *,
        string_split(topics, ',') AS topic_list,
        if(length(topic_list[2]) >= 42, '0x' || right(topic_list[2], 40), NULL) AS from_address,
        if(length(topic_list[3]) >= 42, '0x' || right(topic_list[3], 40), NULL) AS to_address,
        -- Wide integers can only be added, so the word is read bit by bit.
        CASE WHEN regexp_full_match(raw_data[3:], '([0-9a-fA-F]{2}){32,}') THEN list_reduce(
            string_split(unhex(raw_data[3:66])::BIT::VARCHAR, '')::BIGNUM[],
            lambda number, digit: number + number + digit
        ) END AS amount
    FROM raw_events
),
transfers AS (
    SELECT id, block_number, log_index, amount,
        floor(block_number / 7200)::BIGINT AS block_day,
        lower(transaction_hash) AS transaction_hash,
        lower(contract_address) AS token,
        lower(from_address) AS sender,
        lower(to_address) AS recipient,
        '0x' || repeat('0', 40) AS zero_address
    FROM decoded_events
    WHERE regexp_full_match(lower(raw_data), '0x[0-9a-f]{64}') AND regexp_full_match(
        lower(topics), '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef(,0x[0-9a-f]{64}){2}'
    )
),
legs AS (
    SELECT *, sender AS address, recipient AS counterparty, false AS incoming, 0::BIGNUM - amount AS change
    FROM transfers
    UNION ALL
    SELECT *, recipient, sender, true, amount FROM transfers
)
