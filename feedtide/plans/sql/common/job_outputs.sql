-- All that the main job's five counts emit for each input: every minute, and every closed window.
SELECT * EXCLUDE (emitted) FROM job_windows WHERE emitted
