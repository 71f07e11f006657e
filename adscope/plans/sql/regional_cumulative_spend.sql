-- Daily regional spend per listed party and region, gap-filled over the
-- overall day span, with its running sum and a flag for the last day.
WITH {{region_rows}}, daily AS (
    SELECT party, region, report_date, coalesce(sum(amount_spent_eur), 0.0) AS amount_spent_eur
    FROM listed GROUP BY 1, 2, 3
), grid AS (
    SELECT k.party, k.region, CAST(g.d AS DATE) AS d
    FROM (SELECT DISTINCT party, region FROM daily) k,
         (SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS d FROM daily) g
), full_days AS (
    SELECT g.party, g.region, g.d AS report_date,
           CASE WHEN x.party IS NULL THEN 0.0 ELSE x.amount_spent_eur END AS amount_spent_eur
    FROM grid g LEFT JOIN daily x ON x.party = g.party AND x.region IS NOT DISTINCT FROM g.region AND x.report_date = g.d
)
SELECT party, region, report_date, amount_spent_eur,
       sum(amount_spent_eur) OVER (PARTITION BY party, region ORDER BY report_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_spent,
       report_date = (SELECT max(report_date) FROM daily) AS is_latest
FROM full_days
