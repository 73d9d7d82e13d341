"""Security master: matching internal securities to the market vendor's, and related reports."""
