-- The delivered comments as typed records.
SELECT TRY_CAST(regexp_extract(doc -> '$.archived', '^(true|false)$') AS BOOLEAN) AS archived,
       doc ->> '$.author' AS author,
       doc ->> '$.author_flair_css_class' AS author_flair_css_class,
       doc ->> '$.author_flair_text' AS author_flair_text,
       doc ->> '$.body' AS body,
       TRY_CAST(regexp_extract(doc -> '$.controversiality', '^-?[0-9]+$') AS BIGINT)
           AS controversiality,
       doc ->> '$.created_utc' AS created_utc,
       doc ->> '$.distinguished' AS distinguished,
       TRY_CAST(regexp_extract(doc -> '$.downs', '^-?[0-9]+$') AS BIGINT) AS downs,
       doc ->> '$.edited' AS edited,
       TRY_CAST(regexp_extract(doc -> '$.gilded', '^-?[0-9]+$') AS BIGINT) AS gilded,
       doc ->> '$.id' AS id,
       doc ->> '$.link_id' AS link_id,
       doc ->> '$.name' AS name,
       doc ->> '$.parent_id' AS parent_id,
       TRY_CAST(regexp_extract(doc -> '$.retrieved_on', '^-?[0-9]+$') AS BIGINT) AS retrieved_on,
       TRY_CAST(regexp_extract(doc -> '$.score', '^-?[0-9]+$') AS BIGINT) AS score,
       TRY_CAST(regexp_extract(doc -> '$.score_hidden', '^(true|false)$') AS BOOLEAN)
           AS score_hidden,
       doc ->> '$.subreddit' AS subreddit,
       doc ->> '$.subreddit_id' AS subreddit_id,
       TRY_CAST(regexp_extract(doc -> '$.ups', '^-?[0-9]+$') AS BIGINT) AS ups,
       year,
       month
FROM ({{delivered_objects}}) WHERE source = 'comments' AND NOT is_blank
