-- Per party the ten most frequent adjacent word pairs (stop phrases removed),
-- keeping one row per distinct text (smallest id) before leaving out two parties.
WITH {{party_texts}}, one_per_text AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY id) AS rn FROM texts) WHERE rn = 1
), kept AS (
    SELECT * FROM one_per_text WHERE NOT coalesce(party IN ('Vrijdenkers (VD)', 'Samen'), false)
), toks AS (
    SELECT party, regexp_extract_all(lower(body), '[\p{L}\p{N}_]+(?:[.''’][\p{L}\p{N}_]+)*') AS t FROM kept
), pairs AS (
    SELECT party, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram FROM toks
), counts AS (
    SELECT party, bigram, CAST(count(*) AS BIGINT) AS n FROM pairs
    WHERE bigram NOT IN (SELECT term FROM stop_terms WHERE kind = 'phrase')
    GROUP BY party, bigram
)
SELECT * FROM (
    SELECT party, bigram, n, CAST(row_number() OVER (PARTITION BY party ORDER BY n DESC, bigram ASC) AS INTEGER) AS rank
    FROM counts)
WHERE rank <= 10
