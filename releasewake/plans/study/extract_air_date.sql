-- The first air date of every title document, as written there.
SELECT title_id,
       CASE WHEN json_type(data, '$.aired.from') = 'VARCHAR'
            THEN data ->> '$.aired.from' END AS aired_from
FROM title_docs JOIN ({{title_data}}) USING (title_id)
