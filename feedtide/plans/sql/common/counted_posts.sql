-- The windowed posts whose window was still open when their delivery came.
SELECT windowed_posts.*
FROM windowed_posts JOIN deliveries USING (delivery)
WHERE time_before IS NULL OR window_end > time_before - INTERVAL 10 MINUTE
