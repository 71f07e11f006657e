-- Regional report rows with date and URL-decoded region from the file name.
WITH {{region_rows}}
SELECT file_name, report_date, region, page_id, page_name,
       CASE WHEN NOT censored THEN TRY_CAST(amount_spent_eur AS DOUBLE) END AS amount_eur, censored, party
FROM region_rows
