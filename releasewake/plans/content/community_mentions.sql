-- Word of mouth about each tracked community, month by month around its release.
-- Matching whole words as the alternative keeps a mention from starting inside one.
WITH mentions AS (
    SELECT subreddit AS origin, year * 12 + month - 1 AS month_index,
           unnest(list_distinct(
               [lower(run) FOR run IN regexp_extract_all(body, '[rR]/(\w+)|\w+', 1) IF run <> '']
           )) AS named
    FROM forum_comments WHERE subreddit IS NOT NULL AND year + month IS NOT NULL)
SELECT subreddit, month_index - release_index AS month_offset, count(*) AS n_comments,
       count(DISTINCT origin) AS n_sources
FROM mentions JOIN ({{release_months}})
  ON named = lower(subreddit) AND regexp_full_match(subreddit, '\w+')
WHERE NOT (named = lower(origin) AND regexp_full_match(origin, '\w+'))
GROUP BY ALL
