search_by_name AS (
    SELECT advertiser_name, n, spend_range_min, spend_range_max, impressions_range_min, impressions_range_max, spend_eur
    FROM (SELECT *, row_number() OVER (PARTITION BY advertiser_name) AS rn FROM ({{creative_totals}}))
    WHERE rn = 1
), library_totals AS ({{unique_ad_totals}})
