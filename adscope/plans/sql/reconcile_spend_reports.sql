-- Each 90-day report beside the daily reports of the 90 days up to its date,
-- per party, with a censored amount anywhere from 0.01 to 100.
WITH {{report_rows}}, amounts AS (
    SELECT kind, report_date, party,
           CAST(CASE WHEN censored THEN 0.01 ELSE coalesce(TRY_CAST(amount_spent_eur AS DOUBLE), 0) END AS DECIMAL(28, 6)) AS low,
           CAST(CASE WHEN censored THEN 100 ELSE coalesce(TRY_CAST(amount_spent_eur AS DOUBLE), 0) END AS DECIMAL(28, 6)) AS high
    FROM report_rows WHERE report_date IS NOT NULL
), reports AS (
    SELECT DISTINCT report_date AS d FROM amounts WHERE kind = '90_days'
), used AS (
    SELECT d, a.* FROM reports JOIN amounts a
    ON (a.kind = '90_days' AND a.report_date = d) OR (a.kind = 'daily' AND a.report_date BETWEEN d - 89 AND d)
), sums AS (
    SELECT d, party,
           coalesce(sum(low) FILTER (WHERE kind = '90_days'), 0) AS report_min,
           coalesce(sum(high) FILTER (WHERE kind = '90_days'), 0) AS report_max,
           coalesce(sum(low) FILTER (WHERE kind = 'daily'), 0) AS daily_min,
           coalesce(sum(high) FILTER (WHERE kind = 'daily'), 0) AS daily_max
    FROM used GROUP BY d, party
), seen AS (
    SELECT d, count(DISTINCT report_date) FILTER (WHERE kind = 'daily') AS n_days FROM used GROUP BY d
)
SELECT d AS report_date, party, CAST(report_min AS DOUBLE) AS report_min, CAST(report_max AS DOUBLE) AS report_max,
       CAST(daily_min AS DOUBLE) AS daily_min, CAST(daily_max AS DOUBLE) AS daily_max,
       CAST(90 - n_days AS INTEGER) AS missing_days,
       CASE WHEN daily_max < report_min THEN 'daily_low' WHEN daily_min > report_max THEN 'daily_high' ELSE 'agrees' END AS status
FROM sums JOIN seen USING (d)
