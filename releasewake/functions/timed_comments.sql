-- The comments with a usable creation time, as epoch seconds and as a UTC date.
SELECT *, DATE '1970-01-01' + CAST(time // 86400 AS INT) AS utc_date
FROM (SELECT *, TRY_CAST(created_utc AS BIGINT) AS time
      FROM forum_comments WHERE regexp_full_match(created_utc, '[0-9]{1,10}'))
