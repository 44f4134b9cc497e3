SELECT token,
    (row_number() OVER (PARTITION BY token ORDER BY transfers.amount DESC, block_number, log_index, id))::INT
        AS transfer_rank,
    id, block_number, sender, recipient, amount::VARCHAR AS amount
FROM transfers
QUALIFY transfer_rank <= 10
