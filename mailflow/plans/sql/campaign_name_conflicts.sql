-- Campaign ids with two or more distinct names in the look-back.
WITH scan AS (
  SELECT *, CAST(timezone('Asia/Tokyo', "timestamp") AS DATE) AS date
  FROM mail_events_daily
  WHERE event_date BETWEEN DATE '2025-12-29' AND DATE '2026-11-30'
)
SELECT marketing_campaign_id, list_sort(list(DISTINCT marketing_campaign_name)) AS names, COUNT(*) AS rows,
       COUNT(DISTINCT marketing_campaign_name) FILTER (WHERE event = 'processed') AS processed_names
FROM scan
WHERE marketing_campaign_id IS NOT NULL AND marketing_campaign_name IS NOT NULL
GROUP BY marketing_campaign_id
HAVING COUNT(DISTINCT marketing_campaign_name) >= 2
