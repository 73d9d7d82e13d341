"""Silver and gold table definitions and the jobs that load them."""
