-- Each release's effect net of the change in communities without one.
WITH figures AS (SELECT * FROM ({{window_figures}}) WHERE early >= 10)
SELECT own.subreddit, own.change AS own_change, count(other.subreddit) AS n_controls,
       avg(other.change) AS control_change, own.change - avg(other.change) AS effect
FROM (FROM figures SEMI JOIN ({{release_months}}) USING (subreddit, release_index)) own
LEFT JOIN figures other ON other.is_free AND other.release_index = own.release_index
GROUP BY own.subreddit, own.change
