archive AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS rn FROM library_ads)
    WHERE rn = 1
), texts AS (
    SELECT a.id, a.ad_creative_body AS body,
           (SELECT r.party FROM party_rules r WHERE regexp_matches(a.funding_entity, r.pattern)
            ORDER BY r.rule_order LIMIT 1) AS party
    FROM archive a WHERE a.ad_creative_body IS NOT NULL
)
