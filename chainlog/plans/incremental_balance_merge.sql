SELECT token, address, sum(change)::VARCHAR AS balance, max(id) AS last_id
FROM legs
WHERE address != zero_address
GROUP BY token, address
HAVING balance != '0'
