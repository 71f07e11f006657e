-- Per party the ten most frequent words (stop words removed), after leaving
-- out two parties and then keeping one row per distinct text (smallest id).
WITH {{party_texts}}, kept AS (
    SELECT * FROM texts WHERE NOT coalesce(party IN ('Vrijdenkers (VD)', 'Samen'), false)
), one_per_text AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY id) AS rn FROM kept) WHERE rn = 1
), words AS (
    SELECT party, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}_]+(?:[.''’][\p{L}\p{N}_]+)*')) AS word
    FROM one_per_text
), counts AS (
    SELECT party, word, CAST(count(*) AS BIGINT) AS n FROM words
    WHERE word NOT IN (SELECT term FROM stop_terms WHERE kind = 'word')
    GROUP BY party, word
)
SELECT * FROM (
    SELECT party, word, n, CAST(row_number() OVER (PARTITION BY party ORDER BY n DESC, word ASC) AS INTEGER) AS rank
    FROM counts)
WHERE rank <= 10
