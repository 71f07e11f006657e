region_rows AS (
    SELECT file_name,
           TRY_CAST(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS report_date,
           url_decode(nullif(regexp_extract(file_name, '_yesterday_(.+)\.csv$', 1), '')) AS region,
           page_id, page_name, amount_spent_eur,
           coalesce(length(amount_spent_eur) = 4 AND contains(amount_spent_eur, '100')
                    AND TRY_CAST(nullif(regexp_extract(amount_spent_eur, '[-+]?[0-9]*\.?[0-9]+', 0), '') AS DOUBLE) = 100,
                    false) AS censored,
           (SELECT r.party FROM party_rules r WHERE regexp_matches(s.disclaimer, r.pattern)
            ORDER BY r.rule_order LIMIT 1) AS party
    FROM region_reports s
), regional AS (
    SELECT file_name, page_id, party, report_date, region,
           CASE WHEN censored
                THEN CAST((('0x' || substr(md5(concat_ws(chr(31), coalesce('v:' || file_name, 'null'),
                                                                  coalesce('v:' || page_id, 'null'))), 1, 8))::BIGINT
                           % 100) + 1 AS DOUBLE)
                ELSE TRY_CAST(amount_spent_eur AS DOUBLE) END AS amount_spent_eur
    FROM region_rows
), listed AS (
    SELECT * FROM regional WHERE party IN (SELECT advertiser_name FROM parties)
)
