-- Library advertisers by unique ads and search advertisers by ads (a name
-- with two ids once), ranked within platform by count, then name.
WITH {{search_by_name}}, rows AS (
    SELECT 'library' AS platform, advertiser_name, n FROM library_totals
    UNION ALL SELECT 'search', advertiser_name, n FROM search_by_name
)
SELECT platform, advertiser_name, n,
       CAST(row_number() OVER (PARTITION BY platform ORDER BY n DESC NULLS LAST, advertiser_name ASC) AS INTEGER) AS rank
FROM rows
