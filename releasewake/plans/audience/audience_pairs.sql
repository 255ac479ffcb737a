-- Every ordered pair of communities in audiences that share an author.
SELECT a.subreddit, b.subreddit AS neighbour, a.n_authors, b.n_authors AS n_neighbour_authors,
       count(*) AS n_shared, count(*) / (a.n_authors + b.n_authors - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.author = b.author AND a.subreddit <> b.subreddit
GROUP BY a.subreddit, b.subreddit, a.n_authors, b.n_authors
