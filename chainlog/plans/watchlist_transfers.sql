SELECT id, contract_address, block_number, from_address, to_address, amount::VARCHAR AS amount
FROM decoded_events
WHERE lower(event_signature) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
    AND lower(contract_address) IN (
        '0xd9b4916ef41c0e05fb084889e422e8e1ab935ab2',
        '0x0f849f9cd8c31f6b3929b83ac46927f5d0f1b865',
        '0xaa3bdbe46966fca4f2fdab210a64eeb25c4cd49c'
    )
