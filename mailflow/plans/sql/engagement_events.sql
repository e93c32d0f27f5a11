-- Opens and clicks paired with every campaign row of their id, age at most 7 days.
WITH scan AS (
  SELECT *, CAST(timezone('Asia/Tokyo', "timestamp") AS DATE) AS date
  FROM mail_events_daily
  WHERE event_date BETWEEN DATE '2025-12-29' AND DATE '2026-11-30'
), kinds AS (
  SELECT marketing_campaign_id, marketing_campaign_name, event, MIN(date) AS first_date, COUNT(*) AS n
  FROM scan WHERE marketing_campaign_name IS NOT NULL
  GROUP BY marketing_campaign_id, marketing_campaign_name, event
), campaigns AS (
  SELECT p.first_date AS issue_date, p.first_date + 7 AS period_date,
         p.marketing_campaign_id, p.marketing_campaign_name,
         p.n AS processed,
         COALESCE(dl.n, 0) AS delivered, COALESCE(df.n, 0) AS deferred,
         COALESCE(dr.n, 0) AS dropped, COALESCE(b.n, 0) AS bounce,
         dl.n - COALESCE(dr.n, 0) AS received
  FROM kinds p
  LEFT JOIN kinds dl ON dl.event = 'delivered' AND dl.first_date = p.first_date
    AND dl.marketing_campaign_id IS NOT DISTINCT FROM p.marketing_campaign_id AND dl.marketing_campaign_name = p.marketing_campaign_name
  LEFT JOIN kinds df ON df.event = 'deferred' AND df.first_date = p.first_date
    AND df.marketing_campaign_id IS NOT DISTINCT FROM p.marketing_campaign_id AND df.marketing_campaign_name = p.marketing_campaign_name
  LEFT JOIN kinds dr ON dr.event = 'dropped' AND dr.first_date = p.first_date
    AND dr.marketing_campaign_id IS NOT DISTINCT FROM p.marketing_campaign_id AND dr.marketing_campaign_name = p.marketing_campaign_name
  LEFT JOIN kinds b ON b.event = 'bounce' AND b.first_date = p.first_date
    AND b.marketing_campaign_id IS NOT DISTINCT FROM p.marketing_campaign_id AND b.marketing_campaign_name = p.marketing_campaign_name
  WHERE p.event = 'processed'
), pairs AS (
  SELECT e.marketing_campaign_id, e.marketing_campaign_name, c.issue_date, e.email,
         CAST(date_diff('day', c.issue_date, e.date) AS BIGINT) AS days, e.date, e."timestamp", e.event, e.url,
         split_part(e.url, '?', 1) AS url_path,
         CASE WHEN strpos(e.url, '?') > 0 THEN split_part(e.url, '?', 2) END AS url_query
  FROM scan e JOIN campaigns c ON e.marketing_campaign_id = c.marketing_campaign_id
  WHERE e.event IN ('open', 'click') AND date_diff('day', c.issue_date, e.date) <= 7
)
SELECT * FROM pairs
