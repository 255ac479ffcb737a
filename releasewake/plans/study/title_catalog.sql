-- All fetched title documents as a typed catalog.
WITH days AS (
    SELECT *, split_part(data ->> '$.aired.from', 'T', 1) AS first_day,
           split_part(data ->> '$.aired.to', 'T', 1) AS last_day,
           '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}' AS shape
    FROM ({{title_data}}))
SELECT title_id, data IS NOT NULL AS readable,
       CASE WHEN json_type(data, '$.title') = 'VARCHAR' THEN data ->> '$.title' END AS title,
       CASE WHEN json_type(data, '$.episodes') LIKE '%BIGINT'
            THEN TRY_CAST(data ->> '$.episodes' AS INT) END AS episodes,
       CASE WHEN regexp_full_match(first_day, shape)
            THEN TRY_CAST(first_day AS DATE) END AS aired_from,
       CASE WHEN regexp_full_match(last_day, shape) THEN TRY_CAST(last_day AS DATE) END AS aired_to,
       list_sort(list_distinct(data ->> '$.genres[*].name')) AS genres
FROM days
