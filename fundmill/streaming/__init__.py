"""Structured Streaming jobs over the raw tables.

By default a job processes all available data and then stops; with an ``interval`` it runs continuously.
When restarted on the same warehouse, it resumes from its checkpoint. No job uses a watermark, because
late rows must never be dropped, and no job depends on arrival order.
"""
