-- The ten words whose use rose most after each community's release.
WITH texts AS (SELECT subreddit, period, body FROM ({{comments_by_period}}) WHERE body IS NOT NULL),
volumes AS (
    SELECT subreddit, count(*) FILTER (period = 'before') AS all_before,
           count(*) FILTER (period = 'after') AS all_after
    FROM texts GROUP BY ALL),
usage AS (
    SELECT subreddit, term, count(*) FILTER (period = 'before') AS n_before,
           count(*) FILTER (period = 'after') AS n_after, (n_after + 1) / (n_before + 1) AS growth
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(body), '[\pL\pN]+'))) AS term
          FROM texts)
    GROUP BY subreddit, term HAVING count(*) >= 5)
SELECT subreddit,
       (row_number() OVER (PARTITION BY subreddit ORDER BY growth DESC, term))::INT AS position,
       term, n_before, n_after, growth * (all_before + 1) / (all_after + 1) AS lift
FROM usage JOIN volumes USING (subreddit) WHERE all_before > 0 AND all_after > 0
QUALIFY position <= 10
