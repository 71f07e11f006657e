-- Regional spend per listed party and region, completed with every region
-- seen, and each region's unrounded share of the party's regional total.
WITH {{region_rows}}, sums AS (
    SELECT party, region, coalesce(sum(amount_spent_eur), 0.0) AS amount_spent_eur FROM listed GROUP BY 1, 2
), grid AS (
    SELECT p.party, r.region FROM (SELECT DISTINCT party FROM sums) p, (SELECT DISTINCT region FROM sums) r
), full_sums AS (
    SELECT g.party, g.region, CASE WHEN s.party IS NULL THEN 0.0 ELSE s.amount_spent_eur END AS amount_spent_eur
    FROM grid g LEFT JOIN sums s ON s.party = g.party AND s.region IS NOT DISTINCT FROM g.region
)
SELECT party, region, amount_spent_eur,
       CASE WHEN sum(amount_spent_eur) OVER (PARTITION BY party) <> 0
            THEN amount_spent_eur / sum(amount_spent_eur) OVER (PARTITION BY party) * 100 END AS budget_share
FROM full_sums
