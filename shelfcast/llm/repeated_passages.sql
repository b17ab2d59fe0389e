-- DuckDB: the words that each document loses to runs of twenty words that also start earlier.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS passage
    FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY place + 20 <= n_words
), later AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), covered AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
