WITH listed AS (SELECT lower(contract_address) FROM known_contracts WHERE contract_kind IN ('token', 'vault'))
SELECT * EXCLUDE (ingested_at)
FROM raw_events
WHERE lower(contract_address) IN (FROM listed) OR NOT EXISTS (FROM listed)
