-- Daily rows of the 337-shard look-back of the 2026-12-01 08:00 UTC run, with the Tokyo date.
SELECT *, CAST(timezone('Asia/Tokyo', "timestamp") AS DATE) AS date
FROM mail_events_daily
WHERE event_date BETWEEN DATE '2025-12-29' AND DATE '2026-11-30'
