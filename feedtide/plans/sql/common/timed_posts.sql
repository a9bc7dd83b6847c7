-- The posts with a usable time, with their minute and the starts of their ten sliding windows.
SELECT *, date_trunc('minute', event_time) AS minute_start,
       [date_trunc('minute', event_time) - to_minutes(back) FOR back IN range(10)] AS window_starts
FROM flat_posts
WHERE event_time IS NOT NULL
