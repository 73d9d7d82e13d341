SELECT * FROM (VALUES
    (1, 'PL_ENTERPRISE_DAILY', 45), (2, 'PL_ENTITY_DAILY', 60), (3, 'PL_ASSET_DAILY', 45), (4, 'PL_MARKET_DAILY', 45),
    (5, 'PL_SECURITY_DAILY', 60), (6, 'PL_TXN_DAILY', 90), (7, 'PL_POSITION_SUMMARY', 30)
) jobs (job_id, job_code, sla_minutes)
