-- Each community's release-month comment total beside its pooled and its own baseline.
WITH posts AS ({{submissions_by_period}}), calendar AS ({{release_calendar}})
SELECT subreddit,
       (SELECT sum(num_comments)::BIGINT
        FROM posts p JOIN calendar any_release
          ON p.year = any_release.previous_year AND p.month = any_release.previous_month
        WHERE p.subreddit = r.subreddit AND period = 'before') AS pooled_total,
       (SELECT sum(num_comments)::BIGINT FROM posts p
        WHERE p.subreddit = r.subreddit AND month_offset = -1 AND p.day <= 10) AS own_total,
       (SELECT sum(num_comments)::BIGINT FROM posts p
        WHERE p.subreddit = r.subreddit AND month_offset = 0) AS release_total
FROM calendar r
