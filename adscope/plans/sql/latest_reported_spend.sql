-- Per listed party the 'after' rows on its latest report date, ranked by
-- cumulative spend (largest first, null last), then party.
WITH src AS ({{cumulative_spend}}), after_rows AS (
    SELECT party, report_date, cum_spent FROM src WHERE type = 'after'
), latest AS (
    SELECT * FROM after_rows a
    WHERE report_date = (SELECT max(report_date) FROM after_rows x WHERE x.party = a.party)
)
SELECT party, report_date, cum_spent,
       CAST(row_number() OVER (ORDER BY cum_spent DESC NULLS LAST, party ASC) AS INTEGER) AS rank
FROM latest
