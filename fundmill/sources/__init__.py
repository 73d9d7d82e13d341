"""Bronze layer: reading raw tables, ingesting deliveries and expiring old rows."""
