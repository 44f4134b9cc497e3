WITH dealings AS (
    SELECT *, count(*) OVER (PARTITION BY address, counterparty) AS shared,
        counterparty NOT IN (address, zero_address) AS is_other
    FROM legs
    WHERE address != zero_address
)
SELECT address,
    count(*) FILTER (NOT incoming) AS sent_count,
    count(*) FILTER (incoming) AS received_count,
    count(DISTINCT token) AS tokens,
    count(DISTINCT block_day) AS active_days,
    min(block_number) AS first_block,
    max(block_number) AS last_block,
    count(DISTINCT counterparty) FILTER (is_other) AS counterparties,
    first(counterparty ORDER BY shared DESC, counterparty) FILTER (is_other) AS top_counterparty
FROM dealings
GROUP BY address
