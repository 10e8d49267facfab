"""Text helpers: line clean-up, positional fields, integer parsing and name folding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An integer cell: optional blanks, an optional sign, digits, optional blanks.
INTEGER_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r$", "")


def split_field(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a line split on every comma, NULL when the line is short."""
    return F.get(F.split(_col(line), ",", -1), index)


def parse_long(text: Column | str) -> Column:
    """The integer written in ``text``; NULL when it is NULL, empty, not an integer or too big."""
    t = _col(text)
    return F.when(
        t.rlike(INTEGER_PATTERN), F.regexp_replace(t, r"[ \t+]", "").try_cast("bigint")
    )


@F.pandas_udf(StringType())
def _casefold(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None else n.strip(" ").casefold())


# Keeps Spark from moving the function below a distinct, where it would run on every row.
_casefold = _casefold.asNondeterministic()


def fold_name(name: Column | str) -> Column:
    """A matching key for names: leading and trailing blanks removed, full Unicode case folding
    (so ``Straße`` and ``STRASSE`` match). Evaluated in Python on Arrow batches, so apply it to
    distinct names (see ``name_keys``), not to every fact row."""
    return _casefold(_col(name))


def name_keys(df: DataFrame, name: str = "country", key: str = "_key") -> DataFrame:
    """The distinct non-NULL values of ``name`` with their folded matching key."""
    names = df.select(name).filter(F.col(name).isNotNull()).distinct()
    return names.withColumn(key, fold_name(name))
