SELECT msg_partition, msg_offset, contract_address, transaction_hash, topics
FROM messages
WHERE lower(topic_list[1]) IN (
        '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef',
        '0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925'
    )
    AND lower(topic_list[3]) IN (
        '0x0000000000000000000000003871a5ed468a8d68ce8377ffb9f803958c4b478c',
        '0x0000000000000000000000001238eb8b8bdeaed95b3d18bb9fc632494653021a'
    )
