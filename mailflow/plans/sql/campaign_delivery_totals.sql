-- Campaign rows with delivery totals over the whole look-back.
WITH scan AS (
  SELECT *, CAST(timezone('Asia/Tokyo', "timestamp") AS DATE) AS date
  FROM mail_events_daily
  WHERE event_date BETWEEN DATE '2025-12-29' AND DATE '2026-11-30'
),
named AS (SELECT * FROM scan WHERE marketing_campaign_name IS NOT NULL)
SELECT MIN(date) FILTER (WHERE event = 'processed') AS issue_date,
       MIN(date) FILTER (WHERE event = 'processed') + 7 AS period_date,
       marketing_campaign_id, marketing_campaign_name,
       COUNT(*) FILTER (WHERE event = 'processed') AS processed,
       COUNT(*) FILTER (WHERE event = 'delivered') AS delivered,
       COUNT(*) FILTER (WHERE event = 'deferred') AS deferred,
       COUNT(*) FILTER (WHERE event = 'dropped') AS dropped,
       COUNT(*) FILTER (WHERE event = 'bounce') AS bounce,
       COUNT(*) FILTER (WHERE event = 'delivered') - COUNT(*) FILTER (WHERE event = 'dropped') AS received
FROM named
GROUP BY marketing_campaign_id, marketing_campaign_name
HAVING COUNT(*) FILTER (WHERE event = 'processed') > 0
