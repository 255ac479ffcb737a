-- The runs of empty months in each tracked community's history.
WITH active AS (
    SELECT DISTINCT subreddit, source, release_index, month_index
    FROM ({{archive_rows}}) JOIN ({{release_months}}) USING (subreddit)),
empty AS (
    SELECT *, make_date(month_index // 12, month_index % 12 + 1, 1) AS first_day,
           month_index - row_number() OVER (PARTITION BY subreddit, source ORDER BY month_index) run
    FROM (SELECT subreddit, source, release_index,
                 unnest(range(min(month_index), max(month_index))) AS month_index
          FROM active GROUP BY subreddit, source, release_index)
    ANTI JOIN active USING (subreddit, source, month_index))
SELECT subreddit, source, min(first_day) AS first_month, max(first_day) AS last_month,
       count(*)::INT AS n_months, (count(*) FILTER (month_index < release_index))::INT AS n_before
FROM empty GROUP BY subreddit, source, run
