-- Daily spend per party from 2020-12-02: null amounts count as 0, censored
-- ones as 50; n_below_100 counts amounts equal to 50 (null if any is null).
WITH {{report_rows}}, rows AS (
    SELECT party, report_date,
           CASE WHEN coalesce(amount_spent_eur, '0') = amount_spent_eur AND censored THEN 50.0
                ELSE TRY_CAST(coalesce(amount_spent_eur, '0') AS DOUBLE) END AS amount
    FROM report_rows WHERE kind = 'daily' AND report_date >= DATE '2020-12-02'
)
SELECT party, report_date, coalesce(sum(amount), 0.0) AS amount_spent_eur,
       CAST(CASE WHEN count(amount) = count(*) THEN count(*) FILTER (WHERE amount = 50) END AS BIGINT) AS n_below_100
FROM rows GROUP BY party, report_date
