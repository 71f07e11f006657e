-- Each demographic cell gets its share of the ad's impressions; an ad without
-- cells counts whole, in the group without gender and age.
WITH {{measured_ads}}, cells AS (
    SELECT id, page_name, il, iu, UNNEST(CASE WHEN len(demographic_distribution) > 0 THEN demographic_distribution
           ELSE [{'percentage': '1', 'age': NULL, 'gender': NULL}] END) AS cell FROM measured
), shares AS (
    SELECT *, TRY_CAST(cell.percentage AS DOUBLE) AS share FROM cells
)
SELECT page_name AS advertiser_name, cell.gender AS gender, cell.age AS age, count(DISTINCT id) AS n_ads,
       sum(il * CASE WHEN share IS NULL OR isnan(share) THEN 0 ELSE share END) AS impressions_min,
       sum(iu * CASE WHEN share IS NULL OR isnan(share) THEN 0 ELSE share END) AS impressions_max
FROM shares GROUP BY ALL
