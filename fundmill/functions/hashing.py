"""Hashes for change detection and deterministic sampling."""

from collections.abc import Iterable


def row_hash(columns: Iterable[str]) -> str:
    """Compute a 64-bit row hash for change detection.

    Nulls are hashed by position, so a value moving to an adjacent column counts as a change. Hashes are
    only compared within the same key, so the probability of missing a change is 2^-64
    regardless of table size.
    """
    return f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns)})"


def portable_sha256(columns: Iterable[str]) -> str:
    """Compute the SHA-256 of the ``|``-delimited values, skipping nulls. Reproducible in other databases."""
    return f"sha2(concat_ws('|', {', '.join(f'string({column})' for column in columns)}), 256)"


def percent_bucket(column: str) -> str:
    """Assign a string to a deterministic bucket from 0 to 99: the first 32 bits of its MD5 hash modulo 100."""
    return f"int(bigint(conv(substr(md5({column}), 1, 8), 16, 10)) % 100)"
