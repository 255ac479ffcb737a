-- The delivered submissions as typed records.
SELECT TRY_CAST(regexp_extract(doc -> '$.archived', '^(true|false)$') AS BOOLEAN) AS archived,
       doc ->> '$.author' AS author,
       doc ->> '$.author_flair_css_class' AS author_flair_css_class,
       doc ->> '$.author_flair_text' AS author_flair_text,
       TRY_CAST(regexp_extract(doc -> '$.created', '^-?[0-9]+$') AS BIGINT) AS created,
       doc ->> '$.created_utc' AS created_utc,
       doc ->> '$.distinguished' AS distinguished,
       doc ->> '$.domain' AS domain,
       TRY_CAST(regexp_extract(doc -> '$.downs', '^-?[0-9]+$') AS BIGINT) AS downs,
       TRY_CAST(regexp_extract(doc -> '$.edited', '^(true|false)$') AS BOOLEAN) AS edited,
       doc ->> '$.from' AS "from",
       doc ->> '$.from_id' AS from_id,
       doc ->> '$.from_kind' AS from_kind,
       TRY_CAST(regexp_extract(doc -> '$.gilded', '^-?[0-9]+$') AS BIGINT) AS gilded,
       TRY_CAST(regexp_extract(doc -> '$.hide_score', '^(true|false)$') AS BOOLEAN) AS hide_score,
       doc ->> '$.id' AS id,
       TRY_CAST(regexp_extract(doc -> '$.is_self', '^(true|false)$') AS BOOLEAN) AS is_self,
       doc ->> '$.link_flair_css_class' AS link_flair_css_class,
       doc ->> '$.link_flair_text' AS link_flair_text,
       doc ->> '$.media' AS media,
       doc ->> '$.name' AS name,
       TRY_CAST(regexp_extract(doc -> '$.num_comments', '^-?[0-9]+$') AS BIGINT) AS num_comments,
       TRY_CAST(regexp_extract(doc -> '$.over_18', '^(true|false)$') AS BOOLEAN) AS over_18,
       doc ->> '$.permalink' AS permalink,
       TRY_CAST(regexp_extract(doc -> '$.quarantine', '^(true|false)$') AS BOOLEAN) AS quarantine,
       TRY_CAST(regexp_extract(doc -> '$.retrieved_on', '^-?[0-9]+$') AS BIGINT) AS retrieved_on,
       TRY_CAST(regexp_extract(doc -> '$.saved', '^(true|false)$') AS BOOLEAN) AS saved,
       TRY_CAST(regexp_extract(doc -> '$.score', '^-?[0-9]+$') AS BIGINT) AS score,
       doc ->> '$.secure_media' AS secure_media,
       doc ->> '$.selftext' AS selftext,
       TRY_CAST(regexp_extract(doc -> '$.stickied', '^(true|false)$') AS BOOLEAN) AS stickied,
       doc ->> '$.subreddit' AS subreddit,
       doc ->> '$.subreddit_id' AS subreddit_id,
       doc ->> '$.thumbnail' AS thumbnail,
       doc ->> '$.title' AS title,
       TRY_CAST(regexp_extract(doc -> '$.ups', '^-?[0-9]+$') AS BIGINT) AS ups,
       doc ->> '$.url' AS url,
       year,
       month
FROM ({{delivered_objects}}) WHERE source = 'submissions' AND NOT is_blank
