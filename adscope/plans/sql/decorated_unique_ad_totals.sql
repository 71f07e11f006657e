-- Unique-ad totals with the listed colour (else one of twelve fallback
-- colours picked by the MD5 digest of the name) and the smallest page id of
-- the name in the archive.
WITH totals AS ({{unique_ad_totals}}), archive AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS rn FROM library_ads)
    WHERE rn = 1
), ids AS (
    SELECT page_name, min(page_id) AS advertiser_id FROM archive GROUP BY page_name
)
SELECT t.advertiser_name, i.advertiser_id,
       coalesce(p.color, ['#1b9e77', '#d95f02', '#7570b3', '#e7298a', '#66a61e', '#e6ab02',
                          '#a6761d', '#666666', '#1f78b4', '#b2df8a', '#fb9a99', '#cab2d6'][
           CAST((('0x' || substr(md5(coalesce('v:' || t.advertiser_name, 'null')), 1, 8))::BIGINT % 12) + 1 AS INTEGER)])
           AS color,
       t.n, t.spend_range_min, t.spend_range_mid, t.spend_range_max, t.impressions_range_min,
       t.impressions_range_mid, t.impressions_range_max, t.potential_reach_min
FROM totals t
LEFT JOIN parties p ON p.advertiser_name = t.advertiser_name
LEFT JOIN ids i ON i.page_name = t.advertiser_name
