search_ads AS (
    SELECT ad_id, bundle_date, advertiser_id,
           CASE advertiser_name
               WHEN 'Christen Midden Beweging' THEN 'Christen Midden'
               WHEN 'SV (Socialistisch Verbond)' THEN 'SV'
               WHEN 'Partij Voor Werk' THEN 'PVW'
               WHEN 'Koers Nederland' THEN 'Koers'
               ELSE advertiser_name END AS advertiser_name,
           impressions, gender_targeting, age_targeting, geo_targeting_included, date_range_start,
           spend_range_min_eur, spend_range_max_eur
    FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY bundle_date DESC) AS rn
          FROM creative_stats
          WHERE contains(regions, 'NL') AND date_range_start >= DATE '2020-09-06')
    WHERE rn = 1
), weekly_rows AS (
    SELECT CASE advertiser_name
               WHEN 'Christen Midden Beweging' THEN 'Christen Midden'
               WHEN 'SV (Socialistisch Verbond)' THEN 'SV'
               WHEN 'Partij Voor Werk' THEN 'PVW'
               WHEN 'Koers Nederland' THEN 'Koers'
               ELSE advertiser_name END AS advertiser_name,
           week_start_date AS d, CASE WHEN spend_eur = 0 THEN 0.01 ELSE spend_eur END AS spend_eur
    FROM advertiser_weekly_spend
    WHERE week_start_date >= DATE '2020-09-06'
), weekly_kept AS (
    SELECT * FROM weekly_rows WHERE advertiser_name IN (SELECT advertiser_name FROM search_ads)
), weekly_grid AS (
    SELECT n.advertiser_name, CAST(g.d AS DATE) AS d
    FROM (SELECT DISTINCT advertiser_name FROM weekly_kept) n,
         (SELECT unnest(generate_series(min(d), max(d), INTERVAL 7 DAY)) AS d FROM weekly_kept) g
), weekly AS (
    SELECT g.advertiser_name, g.d AS date_range_start,
           CASE WHEN k.advertiser_name IS NULL THEN 0.0 ELSE k.spend_eur END AS spend_eur
    FROM weekly_grid g LEFT JOIN weekly_kept k ON k.advertiser_name = g.advertiser_name AND k.d = g.d
), measured_search AS (
    SELECT advertiser_name, date_range_start,
           spend_range_min_eur AS s_lo, spend_range_max_eur AS s_hi,
           (spend_range_min_eur + spend_range_max_eur) / 2 AS s_mid,
           CASE impressions WHEN '≤ 10k' THEN 1.0 WHEN '10k-100k' THEN 10000.0 WHEN '100k-1M' THEN 100000.0
                            WHEN '1M-10M' THEN 1000000.0 ELSE 0.0 END AS i_lo,
           CASE impressions WHEN '≤ 10k' THEN 10000.0 WHEN '10k-100k' THEN 100000.0 WHEN '100k-1M' THEN 1000000.0
                            WHEN '1M-10M' THEN 10000000.0 ELSE 0.0 END AS i_hi
    FROM search_ads
)
