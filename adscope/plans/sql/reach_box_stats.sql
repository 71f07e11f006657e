-- Tukey box statistics of log10 unique-ad potential reach per advertiser.
WITH src AS ({{reach_by_unique_ad}}), vals AS (
    SELECT advertiser_name AS g1, NULL::VARCHAR AS g2,
           CASE WHEN potential_reach_min > 0 THEN log10(potential_reach_min) END AS v FROM src
), {{box_stats}}
SELECT g1 AS advertiser_name, q1, q2, q3, whisker_low, whisker_high, n_outliers, n FROM boxes
