-- Comment activity before, during and after each title's run.
WITH phases AS (
    SELECT subreddit, n_days, unnest(['before', 'airing', 'after']) AS phase,
           unnest([aired_from - n_days, aired_from, aired_to + 1]) AS first_date
    FROM (SELECT DISTINCT subreddit, aired_from, aired_to, (aired_to - aired_from + 1)::INT n_days
          FROM titles JOIN ({{title_catalog}}) USING (title_id) WHERE aired_to >= aired_from))
SELECT p.subreddit, phase, first_date, n_days, count(time) AS n_comments,
       count(DISTINCT nullif(author, '[deleted]')) AS n_authors
FROM phases p LEFT JOIN ({{timed_comments}}) c
  ON c.subreddit = p.subreddit AND utc_date >= first_date AND utc_date < first_date + n_days
GROUP BY ALL
