snap AS (
    SELECT ad_id, paying_advertiser_name, start_day, impressions FROM (
        SELECT *, CAST(TRY_STRPTIME(substr(start_date, 1, 10), '%Y/%m/%d') AS DATE) AS start_day
        FROM snap_ads WHERE country_code = 'NL')
    WHERE start_day >= DATE '2020-09-01'
)
