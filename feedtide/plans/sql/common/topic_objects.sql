-- The topic's records, with the payload as JSON if it is one object.
WITH decoded AS MATERIALIZED (SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS value FROM post_topic)
SELECT * EXCLUDE (value), CASE WHEN json_type(value) = 'OBJECT' THEN value END AS body
FROM decoded
