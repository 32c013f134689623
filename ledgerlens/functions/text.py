"""Text cleaning expressions for identifiers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around identifiers: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_blanks(c: str | Column) -> Column:
    """Remove surrounding white space, keeping leading zeros and inner text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITE_SPACE))


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a DATE."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def flatten_columns(df, sep: str = "."):
    """Select every leaf of nested struct columns as a top-level column named by its path.

    ``data`` with fields ``CERT`` and ``REPDTE`` gives columns ``data.CERT``
    and ``data.REPDTE``; absent nested values stay NULL.  Arrays are kept as
    they are.  Use backticks to refer to the dotted names afterwards.
    """
    from pyspark.sql import types as T

    def leaves(prefix: list[str], dtype):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from leaves([*prefix, field.name], field.dataType)
        else:
            yield prefix

    cols = []
    for path in leaves([], df.schema):
        c = F.col(f"`{path[0]}`")
        for name in path[1:]:
            c = c.getField(name)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)
