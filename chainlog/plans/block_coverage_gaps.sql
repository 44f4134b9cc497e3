SELECT lag(block_number) OVER (ORDER BY block_number) + 1 AS first_block,
    block_number - 1 AS last_block,
    block_number - first_block AS missing_blocks
FROM (SELECT block_number FROM raw_events UNION SELECT block_number FROM messages WHERE is_valid)
QUALIFY missing_blocks >= 25
