SELECT window_start, hashtag, count(*) AS num, min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM windowed_uses
GROUP BY ALL
