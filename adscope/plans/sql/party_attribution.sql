-- Every (page, disclaimer) pair with the party of the first matching rule.
SELECT p.page_id, p.funding_entity,
       (SELECT r.party FROM party_rules r WHERE regexp_matches(p.funding_entity, r.pattern)
        ORDER BY r.rule_order LIMIT 1) AS party
FROM (SELECT DISTINCT page_id, funding_entity FROM library_ads) p
