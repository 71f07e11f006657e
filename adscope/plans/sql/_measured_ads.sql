archive AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS rn FROM library_ads)
    WHERE rn = 1
), bounds AS (
    SELECT id, page_name, pulled_at, ad_delivery_stop_time, demographic_distribution,
           TRY_CAST(substr(ad_delivery_start_time, 1, 10) AS DATE) AS start_day,
           TRY_CAST(struct_extract(spend, 'lower_bound') AS DOUBLE) AS sl, TRY_CAST(struct_extract(spend, 'upper_bound') AS DOUBLE) AS su,
           TRY_CAST(struct_extract(impressions, 'lower_bound') AS DOUBLE) AS il, TRY_CAST(struct_extract(impressions, 'upper_bound') AS DOUBLE) AS iu
    FROM archive
), measured AS (
    SELECT * REPLACE (CASE WHEN sl = 0 THEN 0.01 ELSE sl END AS sl, CASE WHEN il = 0 THEN 0.01 ELSE il END AS il)
    FROM bounds WHERE start_day >= DATE '2020-09-01' AND il IS NOT NULL AND iu IS NOT NULL
)
