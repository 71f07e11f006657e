-- One value per listed party with its rank, then running values by day or week.
WITH library AS (FROM ({{unique_ad_totals}})), search AS (SELECT DISTINCT ON (advertiser_name) * FROM ({{creative_totals}})),
weeks AS (
    SELECT advertiser_name, date_range_start, max(n) AS n, CASE WHEN count(spend_eur) = count(*) THEN sum(spend_eur) END AS spend_eur
    FROM ({{creative_timeline}}) GROUP BY ALL
), sums AS (
    SELECT advertiser_name, date_range_start, sum(n) OVER w AS n, CASE WHEN count(spend_eur) OVER w = count(*) OVER w THEN sum(spend_eur) OVER w END AS spend_eur
    FROM weeks WINDOW w AS (PARTITION BY advertiser_name ORDER BY date_range_start)
), single AS (
    SELECT 'ads' AS chart, 'library' AS platform, advertiser_name, CAST(n AS DOUBLE) AS value FROM library
    UNION ALL SELECT 'ads', 'search', advertiser_name, n FROM search
    UNION ALL SELECT 'spend', 'library', party, cum_spent FROM ({{latest_reported_spend}})
    UNION ALL SELECT 'spend', 'search', advertiser_name, spend_eur FROM search
    UNION ALL SELECT 'impressions_min', 'library', advertiser_name, impressions_range_min FROM library WHERE impressions_range_min IS NOT NULL
    UNION ALL SELECT 'impressions_max', 'library', advertiser_name, impressions_range_max FROM library WHERE impressions_range_max IS NOT NULL
    UNION ALL SELECT 'impressions_min', 'search', advertiser_name, impressions_range_min FROM search WHERE impressions_range_min IS NOT NULL
    UNION ALL SELECT 'impressions_max', 'search', advertiser_name, impressions_range_max FROM search WHERE impressions_range_max IS NOT NULL
), timed AS (
    SELECT 'ads_over_time' AS chart, 'library' AS platform, advertiser_name, date_range_start AS day, CAST(n AS DOUBLE) AS value FROM ({{cumulative_timeline}})
    UNION ALL SELECT 'ads_over_time', 'search', advertiser_name, date_range_start, n FROM sums
    UNION ALL SELECT 'spend_over_time', 'library', party, report_date, cum_spent FROM ({{cumulative_spend}}) WHERE type = 'after'
    UNION ALL SELECT 'spend_over_time', 'search', advertiser_name, date_range_start, spend_eur FROM sums
)
SELECT chart, platform, advertiser_name, CAST(NULL AS DATE) AS day, value,
       CAST(row_number() OVER (PARTITION BY chart, platform ORDER BY value DESC NULLS LAST, advertiser_name) AS INT) AS rank
FROM single WHERE advertiser_name IN (SELECT advertiser_name FROM parties)
UNION ALL SELECT chart, platform, advertiser_name, day, value, NULL FROM timed WHERE advertiser_name IN (SELECT advertiser_name FROM parties)
