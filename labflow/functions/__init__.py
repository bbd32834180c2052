"""Column -> Column building blocks, all built-in Spark expressions."""

from labflow.functions.casts import strict_cast
from labflow.functions.dates import parse_created_date
from labflow.functions.keys import file_stem, project_key, quote_prefix

__all__ = [
     "file_stem",
    "parse_created_date", "project_key", "quote_prefix", "strict_cast",
]
