-- Typed pulls, one row per (id, pulled_at), with a validity flag.
WITH rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, pulled_at) AS rn FROM library_ads)
    WHERE rn = 1
), typed AS (
    SELECT id, pulled_at, page_id AS advertiser_id, page_name AS advertiser_name, funding_entity,
           TRY_CAST(substr(ad_delivery_start_time, 1, 10) AS DATE) AS start_day,
           TRY_CAST(substr(ad_creation_time, 1, 10) AS DATE) AS created_day,
           TRY_CAST(substr(ad_delivery_stop_time, 1, 10) AS DATE) AS stop_day,
           TRY_CAST(struct_extract(spend, 'lower_bound') AS DOUBLE) AS spend_lower,
           TRY_CAST(struct_extract(spend, 'upper_bound') AS DOUBLE) AS spend_upper,
           TRY_CAST(struct_extract(impressions, 'lower_bound') AS DOUBLE) AS impressions_lower,
           TRY_CAST(struct_extract(impressions, 'upper_bound') AS DOUBLE) AS impressions_upper,
           TRY_CAST(struct_extract(potential_reach, 'lower_bound') AS DOUBLE) AS reach_lower,
           TRY_CAST(struct_extract(potential_reach, 'upper_bound') AS DOUBLE) AS reach_upper,
           coalesce(list_bool_or(list_transform(demographic_distribution, lambda x:
               coalesce(NOT (TRY_CAST(x.percentage AS DOUBLE) BETWEEN 0 AND 1)
                        OR isnan(TRY_CAST(x.percentage AS DOUBLE)), true))), false) AS bad_demo,
           coalesce(list_bool_or(list_transform(region_distribution, lambda x:
               coalesce(NOT (TRY_CAST(x.percentage AS DOUBLE) BETWEEN 0 AND 1)
                        OR isnan(TRY_CAST(x.percentage AS DOUBLE)), true))), false) AS bad_region
    FROM rows
)
SELECT * EXCLUDE (bad_demo, bad_region),
       NOT (start_day IS NULL OR spend_lower IS NULL OR bad_demo OR bad_region) AS is_valid
FROM typed
