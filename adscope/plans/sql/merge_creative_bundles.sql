-- Search ads of the country and period: per ad id the row of its latest
-- bundle, with the four advertiser aliases applied.
WITH {{search_ads}}
SELECT * FROM search_ads
