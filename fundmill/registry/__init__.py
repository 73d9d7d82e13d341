"""Metadata registries: keys, crosswalk mappings between keys, and bulk updates to any registry."""
