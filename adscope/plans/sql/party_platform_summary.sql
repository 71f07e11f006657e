-- Per listed party: library and search ad counts and spend ranges.
WITH {{search_by_name}}
SELECT p.advertiser_name AS party, p.color, l.n AS library_n, l.spend_range_min AS library_spend_min,
       l.spend_range_max AS library_spend_max, s.n AS search_n, s.spend_range_min AS search_spend_min,
       s.spend_range_max AS search_spend_max
FROM parties p
LEFT JOIN library_totals l ON l.advertiser_name = p.advertiser_name
LEFT JOIN search_by_name s ON s.advertiser_name = p.advertiser_name
