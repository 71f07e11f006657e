-- Running totals of the unique-ad timeline per advertiser; a null makes that
-- column null from its day on.
WITH t AS ({{unique_ad_timeline}})
SELECT advertiser_name, date_range_start,
       CAST(sum(n) OVER w AS BIGINT) AS n,
       CASE WHEN sum(CASE WHEN spend_range_min IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(spend_range_min) OVER w END AS spend_range_min,
       CASE WHEN sum(CASE WHEN spend_range_mid IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(spend_range_mid) OVER w END AS spend_range_mid,
       CASE WHEN sum(CASE WHEN spend_range_max IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(spend_range_max) OVER w END AS spend_range_max,
       CASE WHEN sum(CASE WHEN impressions_range_min IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(impressions_range_min) OVER w END AS impressions_range_min,
       CASE WHEN sum(CASE WHEN impressions_range_mid IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(impressions_range_mid) OVER w END AS impressions_range_mid,
       CASE WHEN sum(CASE WHEN impressions_range_max IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(impressions_range_max) OVER w END AS impressions_range_max,
       CASE WHEN sum(CASE WHEN potential_reach_min IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(potential_reach_min) OVER w END AS potential_reach_min
FROM t
WINDOW w AS (PARTITION BY advertiser_name ORDER BY date_range_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
