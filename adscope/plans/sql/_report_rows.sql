report_rows AS (
    SELECT file_name,
           TRY_CAST(nullif(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS report_date,
           CASE WHEN contains(file_name, '_yesterday_') THEN 'daily'
                WHEN contains(file_name, '_last_90_days_') THEN '90_days' END AS kind,
           page_id, page_name, disclaimer, amount_spent_eur,
           coalesce(length(amount_spent_eur) = 4 AND contains(amount_spent_eur, '100')
                    AND TRY_CAST(nullif(regexp_extract(amount_spent_eur, '[-+]?[0-9]*\.?[0-9]+', 0), '') AS DOUBLE) = 100,
                    false) AS censored,
           (SELECT r.party FROM party_rules r WHERE regexp_matches(s.disclaimer, r.pattern)
            ORDER BY r.rule_order LIMIT 1) AS party
    FROM spend_reports s
)
