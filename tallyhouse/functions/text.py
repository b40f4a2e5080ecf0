"""Helpers for length-limited text columns, where trailing spaces don't count toward the limit."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def trim_excess_padding(text: str, width: int) -> Column:
    """Trim trailing spaces beyond ``width`` characters."""
    return expr(
        f"if(endswith({text}, ' '), left({text}, greatest({width}, length(rtrim({text})))), {text})"
    )


def max_trimmed_length(*texts: str) -> Column:
    """Return the maximum length of the texts, ignoring trailing spaces, or 0 if all are null."""
    return expr(f"greatest(0, {', '.join(f'length(rtrim({text}))' for text in texts)})")
