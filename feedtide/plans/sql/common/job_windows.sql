-- Every window of the main job's five counts for each input, and whether the job emits it: minutes always are.
WITH labelled AS (
    SELECT source, event_time, 'total_tweet_count' AS result_table, [NULL::VARCHAR] AS labels FROM job_inputs
    UNION ALL SELECT source, event_time, 'hashtag_counts', hashtags FROM job_inputs
    UNION ALL SELECT source, event_time, 'nationality_counts', [country] FROM job_inputs
    UNION ALL SELECT source, event_time, 'ukrainian_hashtag_counts', hashtags FROM job_inputs WHERE country = 'Ukraine'
), windowed AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(10))) AS window_start
    FROM (SELECT *, max(event_time) OVER (PARTITION BY source, result_table) AS latest FROM labelled)
)
SELECT source, result_table, window_start, window_start + INTERVAL 10 MINUTE AS window_end, label, count(*) AS num,
       window_start <= latest - INTERVAL 20 MINUTE AS emitted
FROM (SELECT *, unnest(labels) AS label FROM windowed)
GROUP BY ALL
UNION ALL
SELECT source, 'tweet_counts_per_minute', date_trunc('minute', event_time),
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE, NULL, count(*), true
FROM job_inputs
GROUP BY source, date_trunc('minute', event_time)
