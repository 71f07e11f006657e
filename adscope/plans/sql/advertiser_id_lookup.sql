-- One id per library page name (the smallest page id) and every distinct
-- (name, id) pair of the merged search ads.
WITH archive AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS rn FROM library_ads)
    WHERE rn = 1
), {{search_ads}}
SELECT 'library' AS platform, page_name AS advertiser_name, min(CAST(page_id AS VARCHAR)) AS advertiser_id
FROM archive GROUP BY page_name
UNION ALL
SELECT DISTINCT 'search', advertiser_name, advertiser_id FROM search_ads
