SELECT connection_id, responses.subscriber_id, status, subscription_id,
    CASE WHEN status = 'error' THEN
        coalesce(responses.content ->> '$.error.message', (responses.content -> 'error')::VARCHAR, 'null')
    END AS error_message,
    count(*) FILTER (NOT frames.is_response AND (frames.content ->> '$.params.subscription') = subscription_id)
        AS notifications,
    count(*) - 1 - notifications AS dropped_frames
FROM responses JOIN frames USING (connection_id)
GROUP BY 1, 2, 3, 4, 5
