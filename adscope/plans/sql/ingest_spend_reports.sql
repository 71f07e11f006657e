-- Every report row with date and kind from its file name, typed amount
-- (null when censored or unparseable), censoring flag and party.
WITH {{report_rows}}
SELECT file_name, report_date, kind, page_id, page_name, disclaimer,
       CASE WHEN NOT censored THEN TRY_CAST(amount_spent_eur AS DOUBLE) END AS amount_eur, censored, party
FROM report_rows
