"""Parse video tags, which the metadata table stores as a comma-separated string."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_tags(tags_col: str = "tags") -> Column:
    """Split a comma-separated string into distinct, trimmed, lowercase, non-empty tags."""
    return F.expr(
        f"array_remove(array_distinct(transform(split({tags_col}, ','), t -> lower(trim(t)))), '')"
    )
