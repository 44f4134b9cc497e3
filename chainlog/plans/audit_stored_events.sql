WITH checked AS (
    SELECT id,
        NOT regexp_full_match(lower(contract_address), '0x[0-9a-f]{40}') AS bad_address,
        NOT regexp_full_match(lower(transaction_hash), '0x[0-9a-f]{64}') AS bad_hash,
        regexp_full_match(lower(topics), '(0x[0-9a-f]{64}(,0x[0-9a-f]{64}){0,3})?') IS NOT TRUE AS bad_topics,
        regexp_full_match(lower(raw_data), '0x([0-9a-f]{64})*') IS NOT TRUE AS bad_data,
        lower(coalesce(event_signature, '')) != split_part(lower(coalesce(topics, '')), ',', 1) AS signature_mismatch,
        id > min(id) OVER (PARTITION BY lower(transaction_hash), log_index) AS case_duplicate,
        count(DISTINCT lower(transaction_hash)) OVER (PARTITION BY block_number, log_index) > 1 AS position_clash
    FROM raw_events
)
SELECT id, check_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (id)) INTO NAME check_name VALUE failed)
WHERE failed
