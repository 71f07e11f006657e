-- Every listed party and region, with the region's share of both totals.
SELECT p.advertiser_name AS party, r.name AS region, b.budget_share, a.percentage AS audience_share
FROM parties p CROSS JOIN regions r
LEFT JOIN ({{regional_budget_share}}) b ON b.party = p.advertiser_name AND b.region = r.name
LEFT JOIN ({{audience_by_region}}) a ON a.advertiser_name = p.advertiser_name AND a.region = r.name
