-- Captured requests with signature and signing timestamp headers (names without ASCII case) and body length.
SELECT request_id, received_at,
       (list_filter(headers, lambda h: lower(h.name) = 'x-event-webhook-signature'))[1].value AS signature,
       (list_filter(headers, lambda h: lower(h.name) = 'x-event-webhook-timestamp'))[1].value AS signed_at,
       raw_body, CAST(octet_length(raw_body) AS INTEGER) AS body_bytes
FROM webhook_requests
