-- Whether established commenters who write more after a release write less elsewhere.
WITH written AS (
    SELECT subreddit, author, year::BIGINT * 12 + month AS time FROM forum_comments
    WHERE author <> '[deleted]' AND subreddit IS NOT NULL AND time IS NOT NULL),
established AS (
    SELECT DISTINCT subreddit, author, year::BIGINT * 12 + month AS released
    FROM written JOIN releases USING (subreddit) WHERE time < released - 6),
veterans AS (
    SELECT e.subreddit,
           count_if(w.subreddit = e.subreddit AND time < released) AS home_early,
           count_if(w.subreddit = e.subreddit AND time >= released) AS home_late,
           count_if(w.subreddit <> e.subreddit AND time < released) AS away_early,
           count_if(w.subreddit <> e.subreddit AND time >= released) AS away_late
    FROM established e JOIN written w USING (author)
    WHERE time BETWEEN released - 6 AND released + 5
    GROUP BY e.subreddit, author)
SELECT subreddit,
       CASE WHEN home_late > home_early THEN 'up'
            WHEN home_late < home_early THEN 'down' ELSE 'same' END AS home_trend,
       CASE WHEN away_late > away_early THEN 'up'
            WHEN away_late < away_early THEN 'down' ELSE 'same' END AS away_trend,
       count(*) AS n_authors,
       count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share
FROM veterans GROUP BY subreddit, home_trend, away_trend
