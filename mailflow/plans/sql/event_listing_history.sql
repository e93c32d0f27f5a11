-- Every stored event except the test address and NULL addresses, address hashed.
SELECT "timestamp", event, md5(email) AS mail_hashed,
       CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', 2) END AS email_domain,
       sg_message_id, marketing_campaign_id, marketing_campaign_name, url, useragent, reason, status, event_date
FROM mail_events_daily
WHERE email <> 'example@test.com'
ORDER BY event, "timestamp"
