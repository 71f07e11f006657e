-- Library advertisers by the lower bound of their spend estimate and search
-- advertisers by reported spend, ranked within platform (null last).
WITH {{search_by_name}}, rows AS (
    SELECT 'library' AS platform, advertiser_name, spend_range_min AS value FROM library_totals
    UNION ALL SELECT 'search', advertiser_name, spend_eur FROM search_by_name
)
SELECT platform, advertiser_name, value,
       CAST(row_number() OVER (PARTITION BY platform ORDER BY value DESC NULLS LAST, advertiser_name ASC) AS INTEGER) AS rank
FROM rows
