"""Lets the columns of an input table pass through an operator, whatever they are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """The top-level column of this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(documents: DataFrame, *results: str) -> list[Column]:
    """All columns but those named like one of ``results``; as in Spark, case doesn't matter."""
    taken = {name.lower() for name in results}
    return [column(name) for name in documents.columns if name.lower() not in taken]


def whole_row(documents: DataFrame, *results: str) -> Column:
    """All columns but ``results`` as one struct ``row``, out of the way of an operator's own columns."""
    return F.struct(*other_columns(documents, *results)).alias("row")


def packed(documents: DataFrame, *results: str) -> DataFrame:
    """Two columns for a function over Arrow batches: ``row`` with all columns but the text and ``results``, and ``text``."""
    kept = other_columns(documents, "text", *results) or [F.lit(None).alias("none")]
    return documents.select(F.struct(*kept).alias("row"), F.col("text").cast("string").alias("text"))


def unpacked(documents: DataFrame, *results: str) -> list[Column]:
    """The columns of ``documents`` but ``results``, in their order, from rows that ``packed`` made."""
    taken = {name.lower() for name in results}
    names = [name for name in documents.columns if name.lower() not in taken]
    return [F.col("text").alias(name) if name.lower() == "text" else F.col("row")[name].alias(name) for name in names]


def extended(schema: StructType, fields: str) -> StructType:
    """The schema with more fields, given as in SQL."""
    return StructType([*schema, *StructType.fromDDL(fields)])
