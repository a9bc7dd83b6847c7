-- The gazetteer as it is, and as it will be after the pending changes.
SELECT 'current' AS edition, name, kind, country, priority FROM gazetteer
UNION ALL
SELECT 'merged', name, kind, country, priority FROM gazetteer ANTI JOIN gazetteer_changes USING (name, kind, country)
UNION ALL
SELECT 'merged', name, kind, country, priority FROM gazetteer_changes
QUALIFY change_id = max(change_id) OVER (PARTITION BY name, kind, country) AND change_type <> 'delete'
