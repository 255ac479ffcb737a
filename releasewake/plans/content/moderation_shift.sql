-- Whether a release brings more removed, deleted and controversial comments.
WITH comments AS (
    SELECT subreddit, period, id, max(if(body = '[removed]', 1, 0)) AS removed,
           max(if(body = '[deleted]', 1, 0)) AS deleted,
           max(if(controversiality > 0, 1, 0)) AS controversial,
           max(if(distinguished = 'moderator', 1, 0)) AS moderator
    FROM ({{comments_by_period}}) WHERE id IS NOT NULL GROUP BY ALL)
SELECT subreddit, period, count(id) AS n_comments, avg(removed) AS removed_rate,
       avg(deleted) AS deleted_rate, avg(controversial) AS controversial_rate,
       avg(moderator) AS moderator_rate
FROM (SELECT DISTINCT subreddit, unnest(['before', 'after']) AS period FROM releases)
LEFT JOIN comments USING (subreddit, period)
GROUP BY ALL
