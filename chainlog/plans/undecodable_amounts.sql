SELECT id, contract_address,
    CASE WHEN regexp_matches(raw_data[3:], '[^0-9a-fA-F]') THEN 'not_hex'
        WHEN length(raw_data[3:]) % 2 = 1 THEN 'odd_length'
        ELSE 'too_short' END AS reason,
    length(raw_data)::INT AS data_length
FROM raw_events
WHERE raw_data NOT IN ('', '0x') AND NOT regexp_full_match(raw_data[3:], '([0-9a-fA-F]{2}){32,}')
