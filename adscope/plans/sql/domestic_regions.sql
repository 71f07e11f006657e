-- The 12 region texts with the most cells among dated ads, ties by name.
WITH archive AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS rn FROM library_ads)
    WHERE rn = 1
), cells AS (
    SELECT unnest(region_distribution, recursive := true)
    FROM archive
    WHERE TRY_CAST(substr(ad_delivery_start_time, 1, 10) AS DATE) >= DATE '2020-09-01'
), counts AS (
    SELECT region, CAST(count(*) AS BIGINT) AS n_cells FROM cells GROUP BY region
)
SELECT region, n_cells, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY n_cells DESC, region ASC NULLS LAST) AS rank FROM counts)
WHERE rank <= 12
