WITH copies AS (
    SELECT transaction_hash, log_index,
        [lower(contract_address), block_number::VARCHAR, lower(topics), lower(raw_data)] AS content
    FROM messages
    WHERE is_valid
),
kept AS (
    SELECT transaction_hash, log_index, id,
        [lower(contract_address), block_number::VARCHAR, lower(topics), lower(raw_data)] AS stored_content
    FROM raw_events
)
SELECT transaction_hash, log_index, count(*) AS messages, count(DISTINCT content) AS versions, id AS stored_id,
    CASE WHEN id IS NULL THEN 'missing'
        WHEN bool_and(content IS NOT DISTINCT FROM stored_content) THEN 'equal'
        ELSE 'different' END AS status
FROM copies LEFT JOIN kept USING (transaction_hash, log_index)
GROUP BY transaction_hash, log_index, id
