ranked AS (
    SELECT g1, g2, v, row_number() OVER (PARTITION BY g1, g2 ORDER BY v) AS r,
           count(*) OVER (PARTITION BY g1, g2) AS n
    FROM vals WHERE v IS NOT NULL
), depths AS (
    SELECT *, floor((n + 3) / 2) / 2 AS depth FROM ranked
), hinges AS (
    SELECT g1, g2, max(n) AS n,
           (max(v) FILTER (WHERE r = floor(depth)) + max(v) FILTER (WHERE r = ceil(depth))) / 2 AS q1,
           (max(v) FILTER (WHERE r = floor((n + 1) / 2)) + max(v) FILTER (WHERE r = ceil((n + 1) / 2))) / 2 AS q2,
           (max(v) FILTER (WHERE r = n + 1 - ceil(depth)) + max(v) FILTER (WHERE r = n + 1 - floor(depth))) / 2 AS q3
    FROM depths GROUP BY g1, g2
), boxes AS (
    SELECT h.g1, h.g2, h.q1, h.q2, h.q3,
           min(v) FILTER (WHERE v >= h.q1 - 1.5 * (h.q3 - h.q1) AND v <= h.q3 + 1.5 * (h.q3 - h.q1)) AS whisker_low,
           max(v) FILTER (WHERE v >= h.q1 - 1.5 * (h.q3 - h.q1) AND v <= h.q3 + 1.5 * (h.q3 - h.q1)) AS whisker_high,
           CAST(count(*) FILTER (WHERE v < h.q1 - 1.5 * (h.q3 - h.q1) OR v > h.q3 + 1.5 * (h.q3 - h.q1)) AS BIGINT) AS n_outliers,
           CAST(h.n AS BIGINT) AS n
    FROM hinges h JOIN ranked x ON x.g1 = h.g1 AND x.g2 IS NOT DISTINCT FROM h.g2
    GROUP BY h.g1, h.g2, h.q1, h.q2, h.q3, h.n
)
