WITH steps AS (
    SELECT token, address, block_number AS from_block, sum(change) AS step
    FROM legs
    WHERE address != zero_address
    GROUP BY token, address, block_number
    HAVING step::VARCHAR != '0'
)
SELECT token, address, from_block,
    lead(from_block) OVER history AS to_block,
    step::VARCHAR AS net_change,
    (sum(step) OVER history)::VARCHAR AS balance
FROM steps
WINDOW history AS (PARTITION BY token, address ORDER BY from_block)
