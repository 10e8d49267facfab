"""CSV files with a header row, read by Spark's CSV source, with column names made snake_case.

Three ways to type the cells: all text (names from the header), a declared schema bound by
position (cells that do not parse become NULL), or types inferred from the values. Reader
options (such as ``positiveInf="inf"`` for infinity in a double column) pass straight through.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def snake_case(name: str) -> str:
    """``Country/Region`` -> ``country_region``; ``1 week % increase`` -> ``1_week_pct_increase``."""
    text = name.strip().replace("%", " pct ")
    text = re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_").lower()
    return text or "column"


def with_snake_case_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case once, so no later query needs backticks."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def read_csv_untyped(spark: SparkSession, path: str, **options) -> DataFrame:
    """Every cell as text, column names from the header."""
    return with_snake_case_names(spark.read.options(**options).csv(path, header=True))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Cells bound by position to ``schema``; a cell that does not parse is NULL, the row is kept."""
    return spark.read.options(**options).schema(schema).csv(path, header=True, mode="PERMISSIVE")


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Types inferred from the values (one extra pass over the files)."""
    return with_snake_case_names(spark.read.options(**options).csv(path, header=True, inferSchema=True))
