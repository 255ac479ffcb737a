-- The verdict on every delivered line, after loading the usable ones.
WITH findings AS (
    SELECT f.source, line_id,
           count(*) FILTER (key IN ('id', 'subreddit') AND type = 'VARCHAR' AND text <> '') AS keys,
           list(key ORDER BY key) FILTER (type <> 'NULL' AND CASE column_type
               WHEN 'BOOLEAN' THEN type <> 'BOOLEAN'
               WHEN 'BIGINT' THEN type NOT LIKE '%BIGINT' OR TRY_CAST(text AS BIGINT) IS NULL
               END) AS bad
    FROM ({{delivered_fields}}) f
    LEFT JOIN ({{declared_columns}}) d ON f.source = d.source AND key = column_name
    GROUP BY ALL)
SELECT source, line_id,
       CASE WHEN is_blank THEN 'blank' WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce(keys, 0) < 2 THEN 'unkeyed' WHEN len(bad) > 0 THEN 'mistyped'
            ELSE 'ok' END AS verdict,
       coalesce(bad, []) AS bad_fields
FROM ({{delivered_objects}}) LEFT JOIN findings USING (source, line_id)
