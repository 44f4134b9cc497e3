WITH daily AS (
    SELECT token, block_day,
        sum(if(sender = zero_address, amount, 0::BIGNUM)) AS mints,
        sum(if(recipient = zero_address, amount, 0::BIGNUM)) AS burns
    FROM transfers
    WHERE zero_address IN (sender, recipient)
    GROUP BY token, block_day
)
SELECT token, block_day, mints::VARCHAR AS minted, burns::VARCHAR AS burned,
    (sum(mints - burns) OVER (PARTITION BY token ORDER BY block_day))::VARCHAR AS supply
FROM daily
