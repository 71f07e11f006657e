-- Creative totals with the listed colour, else one of twelve fallback colours
-- picked by the MD5 digest of the name.
WITH totals AS ({{creative_totals}})
SELECT t.advertiser_name, t.advertiser_id,
       coalesce(p.color, ['#1b9e77', '#d95f02', '#7570b3', '#e7298a', '#66a61e', '#e6ab02',
                          '#a6761d', '#666666', '#1f78b4', '#b2df8a', '#fb9a99', '#cab2d6'][
           CAST((('0x' || substr(md5(coalesce('v:' || t.advertiser_name, 'null')), 1, 8))::BIGINT % 12) + 1 AS INTEGER)])
           AS color,
       t.n, t.spend_range_min, t.spend_range_mid, t.spend_range_max, t.impressions_range_min,
       t.impressions_range_mid, t.impressions_range_max, t.spend_eur
FROM totals t LEFT JOIN parties p ON p.advertiser_name = t.advertiser_name
