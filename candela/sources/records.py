"""Result rows as JSON records, the form the query endpoints return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from candela.functions.rounding import nan_to_null


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row in ``value``; every key present, NULL and NaN as ``null``."""
    cols = [
        nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))
