WITH RECURSIVE orders (filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM (SELECT *, unnest(['A', 'B', 'C', 'D', 'E']) AS letter FROM orders)
    WHERE NOT contains(filter_order, letter)),
steps AS (
    SELECT *, filter_order[step] AS letter
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
verdicts AS (
    SELECT part,
           if(len(words) < 100, 'A', '')
           || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS fails,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts),
fates AS (
    SELECT *, length(regexp_extract(filter_order, '^[^.' || fails || ']*')) + 1 AS removed_at
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL), steps)
SELECT part, filter_order, step,
       sum(if(removed_at > step, n, 0))::BIGINT AS kept,
       sum(if(removed_at = step, n, 0))::BIGINT AS removed,
       sum(if(removed_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
       sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(removed_at = step AND is_good, n, 0))::BIGINT AS good_lost,
       sum(if(removed_at = step AND is_toxic, n, 0))::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
       letter AS "filter"
FROM fates GROUP BY part, filter_order, step, letter
