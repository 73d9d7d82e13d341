SELECT * EXCLUDE (_batch_id, _ingested_at, examined, failed) FROM judged_transactions WHERE examined AND failed = ''
