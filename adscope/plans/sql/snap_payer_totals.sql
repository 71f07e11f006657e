-- Per short-video payer: ads, known impressions and the party its name points
-- to, beside the library and search totals of advertisers of that name.
WITH {{snap_ads}}, {{search_by_name}}, payers AS (
    SELECT paying_advertiser_name, count(*) AS n_ads, CAST(sum(impressions) AS BIGINT) AS impressions,
           count(*) - count(impressions) AS n_unknown
    FROM snap GROUP BY paying_advertiser_name
)
SELECT p.paying_advertiser_name,
       (SELECT r.party FROM party_rules r WHERE regexp_matches(p.paying_advertiser_name, r.pattern)
        ORDER BY r.rule_order LIMIT 1) AS party,
       p.n_ads, p.impressions, p.n_unknown,
       l.n AS library_n, l.impressions_range_min AS library_impressions_min, l.impressions_range_max AS library_impressions_max,
       s.n AS search_n, s.impressions_range_min AS search_impressions_min, s.impressions_range_max AS search_impressions_max
FROM payers p
LEFT JOIN library_totals l ON l.advertiser_name = p.paying_advertiser_name
LEFT JOIN search_by_name s ON s.advertiser_name = p.paying_advertiser_name
