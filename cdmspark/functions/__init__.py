"""Column-level functions: lenient casts, packed codes, identity keys and completeness."""

from .casting import convert, fits_type, null_token, to_strict_integral
from .codes import completeness, content_key, hash_id, natural_key, split_packed

__all__ = [
    "completeness",
    "content_key",
    "convert",
    "fits_type",
    "hash_id",
    "natural_key",
    "null_token",
    "split_packed",
    "to_strict_integral",
]
