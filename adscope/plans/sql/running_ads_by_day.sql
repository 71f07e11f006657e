-- An ad runs from its start day to its stop day, not beyond its latest pull, and
-- one day at least; its bounds are spread evenly over its days.
WITH {{measured_ads}}, spans AS (
    SELECT *, greatest(start_day, least(coalesce(TRY_CAST(substr(ad_delivery_stop_time, 1, 10) AS DATE), pulled_at::DATE), pulled_at::DATE)) AS last_day
    FROM measured
), days AS (
    SELECT *, last_day - start_day + 1 AS n, UNNEST(generate_series(start_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT page_name AS advertiser_name, day, count(*) AS n_running, sum(coalesce(sl, 0) / n) AS spend_min, sum(coalesce(su, 0) / n) AS spend_max,
       sum(il / n) AS impressions_min, sum(iu / n) AS impressions_max
FROM days GROUP BY ALL
