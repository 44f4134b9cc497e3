SELECT id, contract_address, block_number,
    max(block_number) OVER (ORDER BY id) AS head_block,
    head_block - block_number AS blocks_late
FROM raw_events
QUALIFY blocks_late > 0
