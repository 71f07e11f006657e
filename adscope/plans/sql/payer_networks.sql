-- Pages connected by common payers (compared without case and outer spaces),
-- with their parties and the ads and spend of the latest pull of each id.
WITH RECURSIVE payers AS (
    SELECT DISTINCT page_id, nullif(lower(trim(funding_entity, ' ')), '') AS payer FROM library_ads
), links AS (
    SELECT DISTINCT a.page_id AS page_id, b.page_id AS other FROM payers a JOIN payers b USING (payer)
), reached AS (
    SELECT DISTINCT page_id, page_id AS other FROM payers
    UNION
    SELECT r.page_id, l.other FROM reached r JOIN links l ON r.other = l.page_id
), networks AS (
    SELECT page_id, min(other) AS network_id FROM reached GROUP BY page_id
), attributed AS ({{party_attribution}}
), parties AS (
    SELECT network_id, coalesce(list_sort(list(DISTINCT party) FILTER (party IS NOT NULL)), []) AS parties
    FROM attributed JOIN networks USING (page_id) GROUP BY network_id
), latest AS (
    SELECT page_id, spend FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pulled_at DESC) AS rn FROM library_ads)
    WHERE rn = 1
), ads AS (
    SELECT network_id, count(*) AS n_ads,
           sum(coalesce(TRY_CAST(struct_extract(spend, 'lower_bound') AS DECIMAL(38, 6)), 0)) AS spend_min,
           sum(coalesce(TRY_CAST(struct_extract(spend, 'upper_bound') AS DECIMAL(38, 6)), 0)) AS spend_max
    FROM latest JOIN networks USING (page_id) GROUP BY network_id
)
SELECT network_id, count(*) AS n_pages, any_value(parties) AS parties, coalesce(any_value(n_ads), 0) AS n_ads,
       CAST(coalesce(any_value(spend_min), 0) AS DOUBLE) AS spend_min, CAST(coalesce(any_value(spend_max), 0) AS DOUBLE) AS spend_max
FROM networks JOIN parties USING (network_id) LEFT JOIN ads USING (network_id)
GROUP BY network_id
