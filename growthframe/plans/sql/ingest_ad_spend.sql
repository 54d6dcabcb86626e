-- latest report per day and campaign, with its number of restatements; NULL-cost latest reports left out
SELECT spend_date, campaign_id, lower(trim(channel)) AS channel, cost, reported_at, CAST(n - 1 AS INTEGER) AS restatements
FROM (SELECT *, row_number() OVER (PARTITION BY spend_date, campaign_id ORDER BY reported_at DESC) AS k,
             count(*) OVER (PARTITION BY spend_date, campaign_id) AS n
      FROM ad_spend)
WHERE k = 1 AND cost IS NOT NULL
