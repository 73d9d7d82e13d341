SELECT _record_id, security_enterprise_key, _ingested_at AS held_at, known_at AS released_at,
    CASE WHEN known_at IS NULL THEN 'PENDING' ELSE 'REPROCESSED' END AS resolution_status
FROM (SELECT *, translated(security_id, 'STM-SEC-') AS security_enterprise_key FROM src_txn_mgmt_raw)
LEFT JOIN (
    SELECT security_enterprise_key, min(_ingested_at) AS known_at FROM judged_securities GROUP BY ALL
) USING (security_enterprise_key)
WHERE security_enterprise_key IS NOT NULL AND (known_at IS NULL OR known_at > _ingested_at)
