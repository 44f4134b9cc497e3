SELECT transaction_hash, token, address, sum(change)::VARCHAR AS net_amount, count(DISTINCT id) AS transfers
FROM legs
GROUP BY transaction_hash, token, address
HAVING net_amount != '0'
