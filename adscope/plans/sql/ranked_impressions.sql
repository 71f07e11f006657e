-- Advertisers of both platforms by the lower bound of their impression range,
-- null values dropped, ranked within platform.
WITH {{search_by_name}}, rows AS (
    SELECT 'library' AS platform, advertiser_name, impressions_range_min AS value FROM library_totals
    UNION ALL SELECT 'search', advertiser_name, impressions_range_min FROM search_by_name
)
SELECT platform, advertiser_name, value,
       CAST(row_number() OVER (PARTITION BY platform ORDER BY value DESC, advertiser_name ASC) AS INTEGER) AS rank
FROM rows WHERE value IS NOT NULL
