-- Per ad id the row of its latest pull.
SELECT id, pulled_at, page_id, page_name, funding_entity, ad_delivery_start_time, ad_creative_body,
       ad_creative_link_title, spend, impressions, potential_reach
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS rn FROM library_ads)
WHERE rn = 1
