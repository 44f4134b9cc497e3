WITH inside AS (SELECT lower(wallet_address) FROM wallet_labels WHERE wallet_label IN ('exchange', 'deposit'))
SELECT token, block_day,
    count(*) FILTER (incoming) AS inflows,
    count(*) FILTER (NOT incoming) AS outflows,
    coalesce((sum(amount) FILTER (incoming))::VARCHAR, '0') AS inflow_amount,
    coalesce((sum(amount) FILTER (NOT incoming))::VARCHAR, '0') AS outflow_amount,
    sum(change)::VARCHAR AS net_amount
FROM legs
WHERE address IN (FROM inside) AND counterparty NOT IN (FROM inside)
GROUP BY token, block_day
