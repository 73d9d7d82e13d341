"""Data marts and extracts for analysts, dashboards and auditors.

``data_dir`` is either a loaded warehouse or a directory of raw tables; see :mod:`fundmill.plans.tables`.
"""
