SELECT token, address,
    coalesce((sum(amount) FILTER (incoming))::VARCHAR, '0') AS received,
    coalesce((sum(amount) FILTER (NOT incoming))::VARCHAR, '0') AS sent,
    sum(change)::VARCHAR AS balance,
    max(block_number) AS last_block
FROM legs
WHERE address != zero_address
GROUP BY token, address
