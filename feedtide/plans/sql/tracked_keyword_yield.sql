SELECT subscriptions.topic, keyword, count(keywords) AS posts,
       count(*) FILTER (len(keywords) = 1) AS sole_posts, max(received_at) AS last_received_at
FROM subscriptions
LEFT JOIN routed_posts ON subscriptions.topic = routed_posts.topic AND list_contains(keywords, keyword)
GROUP BY ALL
