-- Spend per party in the 90-day report of 2020-12-01: censored and
-- unparseable amounts add nothing and are counted; four zero seed rows added.
WITH {{report_rows}}, rows AS (
    SELECT party, CASE WHEN NOT censored THEN TRY_CAST(amount_spent_eur AS DOUBLE) END AS amount
    FROM report_rows WHERE kind = '90_days' AND report_date = DATE '2020-12-01'
)
SELECT party, DATE '2020-12-01' AS report_date, coalesce(sum(amount), 0.0) AS spent_since_sepfirst,
       CAST(count(*) - count(amount) AS BIGINT) AS n_below_100
FROM rows GROUP BY party
UNION ALL
SELECT party, DATE '2020-12-01', 0.0, CAST(0 AS BIGINT)
FROM (VALUES ('Stem1'), ('Vonk'), ('Nieuw21'), ('55Plus')) t(party)
