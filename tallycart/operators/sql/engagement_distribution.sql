-- uses: user_activity_counts
SELECT interactions, users, sum(users) OVER w / sum(users) OVER () AS user_share,
       sum(users * interactions) OVER w / sum(users * interactions) OVER () AS interaction_share
FROM (SELECT interactions, count(*) AS users FROM user_activity_counts WHERE user_id IS NOT NULL GROUP BY ALL)
WINDOW w AS (ORDER BY interactions DESC)
