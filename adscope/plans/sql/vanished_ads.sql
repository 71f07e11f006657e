-- Archived ads (latest row per id) that the latest pull day does not list,
-- ranked by spend upper bound (largest first, null last), then id.
WITH last_day AS (
    SELECT max(CAST(pulled_at AS DATE)) AS d FROM library_ads
), latest_ids AS (
    SELECT DISTINCT id FROM library_ads WHERE CAST(pulled_at AS DATE) = (SELECT d FROM last_day)
), archive AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS rn FROM library_ads)
    WHERE rn = 1
), gone AS (
    SELECT id, page_name, pulled_at AS last_pulled_at,
           TRY_CAST(struct_extract(spend, 'upper_bound') AS DOUBLE) AS spend_upper
    FROM archive WHERE id NOT IN (SELECT id FROM latest_ids)
)
SELECT *, CAST(row_number() OVER (ORDER BY spend_upper DESC NULLS LAST, id ASC) AS BIGINT) AS rank FROM gone
