-- Short-video ads and impressions (strict sum) per payer and start day,
-- every payer completed with every day of the overall span.
WITH {{snap_ads}}, daily AS (
    SELECT paying_advertiser_name, start_day, CAST(count(*) AS BIGINT) AS n_ads,
           CASE WHEN count(impressions) = count(*) THEN sum(impressions) END AS impressions
    FROM snap GROUP BY 1, 2
), grid AS (
    SELECT p.paying_advertiser_name, CAST(g.d AS DATE) AS d
    FROM (SELECT DISTINCT paying_advertiser_name FROM daily) p,
         (SELECT unnest(generate_series(min(start_day), max(start_day), INTERVAL 1 DAY)) AS d FROM daily) g
)
SELECT g.paying_advertiser_name, g.d AS start_day,
       CAST(CASE WHEN x.start_day IS NULL THEN 0 ELSE x.n_ads END AS BIGINT) AS n_ads,
       CAST(CASE WHEN x.start_day IS NULL THEN 0 ELSE x.impressions END AS BIGINT) AS impressions
FROM grid g LEFT JOIN daily x ON x.paying_advertiser_name = g.paying_advertiser_name AND x.start_day = g.d
