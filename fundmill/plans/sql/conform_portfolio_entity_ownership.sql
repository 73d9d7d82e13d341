SELECT * EXCLUDE (_batch_id, _ingested_at, examined, failed) FROM judged_portfolio_stakes WHERE examined AND failed = ''
