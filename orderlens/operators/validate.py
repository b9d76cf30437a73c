"""Validation and typing of delivered extract lines.

Every delivered line is typed in one projection: text fields are stripped, dates, integers and
amounts parsed, and each failed rule is added to a ``reasons`` array. A line is valid when the
array is empty. The projection is narrow (no shuffle) and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parsing import (
    amount_from_text,
    date_from_text,
    parse_amount,
    parse_extract_date,
    parse_unsigned_int,
    unsigned_int_from_text,
)
from orderlens.functions.text import strip_blanks, unless_missing
from orderlens.schema import AMOUNT_COLUMNS, DATE_COLUMNS, INTEGER_COLUMNS, ORDER_VALUE_COLUMNS, TEXT_LIMITS

LINE_KEYS = ("batch_id", "line_number")


def trimmed_text_fields(lines: DataFrame) -> DataFrame:
    """batch_id, line_number and the four text fields without surrounding blanks."""
    return lines.select(*LINE_KEYS, *[strip_blanks(c).alias(c) for c in TEXT_LIMITS])


def parsed_dates(lines: DataFrame) -> DataFrame:
    """batch_id, line_number and the order and ship dates typed from ``d-Mon-yy`` text."""
    return lines.select(*LINE_KEYS, *[parse_extract_date(c).alias(c) for c in DATE_COLUMNS])


def parsed_integers(lines: DataFrame) -> DataFrame:
    """batch_id, line_number and the three ids and the quantity typed from digits-only text."""
    return lines.select(*LINE_KEYS, *[parse_unsigned_int(c).alias(c) for c in INTEGER_COLUMNS])


def parsed_amounts(lines: DataFrame) -> DataFrame:
    """batch_id, line_number, unit_price, unit_cost and total_revenue as exact fixed-point values."""
    return lines.select(
        *LINE_KEYS,
        *[parse_amount(src, p, s).alias(name) for name, (src, p, s) in AMOUNT_COLUMNS.items()],
    )


def spread_over_cores(lines: DataFrame) -> DataFrame:
    """Round-robin ``lines`` over all cores when they arrive in fewer tasks than there are cores.

    Typing is CPU-bound; an input of one large unsplittable file would otherwise be parsed by one
    task. Inputs already split into enough tasks pass through without a shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def _source(name: str) -> str:
    """Extract field a stored column is typed from."""
    return AMOUNT_COLUMNS[name][0] if name in AMOUNT_COLUMNS else name


def _typed_value(name: str, text: Column) -> Column:
    if name in DATE_COLUMNS:
        return date_from_text(text)
    if name in INTEGER_COLUMNS:
        return unsigned_int_from_text(text)
    if name in AMOUNT_COLUMNS:
        _, precision, scale = AMOUNT_COLUMNS[name]
        return amount_from_text(text, precision, scale)
    return text


def _failure(name: str) -> str:
    if name in DATE_COLUMNS:
        return "is not a d-Mon-yy calendar date"
    if name in INTEGER_COLUMNS:
        return "is not an unsigned integer within int"
    _, precision, scale = AMOUNT_COLUMNS[name]
    return f"is not an amount that fits decimal({precision},{scale})"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every extract line with its typed values, the order number as delivered and its failed rules.

    Columns: batch_id, line_number, delivered_order_number, the 13 stored value columns (NULL
    where a field is missing or does not parse) and ``reasons`` (array of failed rules, empty for a
    valid line). Four stacked projections (stripped text, present text, typed values, rules) let each field
    be stripped, compared and parsed once; Catalyst keeps them apart because their values are reused. The
    rules are listed for invalid lines only, as filtering that list costs more than checking a valid line.
    """
    stripped = spread_over_cores(lines).select(
        *LINE_KEYS,
        "corrupt_line",
        F.col("order_number").alias("delivered_order_number"),
        *[strip_blanks(_source(name)).alias(f"_text_{name}") for name in ORDER_VALUE_COLUMNS],
    )
    texts = stripped.select(
        *LINE_KEYS,
        "corrupt_line",
        "delivered_order_number",
        *[unless_missing(F.col(f"_text_{name}")).alias(f"_text_{name}") for name in ORDER_VALUE_COLUMNS],
    )
    typed = texts.select(
        *LINE_KEYS,
        "corrupt_line",
        "delivered_order_number",
        *[F.col(f"_text_{name}") for name in ORDER_VALUE_COLUMNS],
        *[_typed_value(name, F.col(f"_text_{name}")).alias(name) for name in ORDER_VALUE_COLUMNS],
    )
    checks: list[Column] = [F.when(F.col("corrupt_line").isNotNull(), F.lit("line does not have 13 fields"))]
    valid = F.col("corrupt_line").isNull()
    for name in ORDER_VALUE_COLUMNS:
        # A missing field has no value either.
        valid &= F.col(name).isNotNull()
        text = F.col(f"_text_{name}")
        source = _source(name)
        checks.append(F.when(text.isNull(), F.lit(f"{source} is missing")))
        if name in TEXT_LIMITS:
            limit = TEXT_LIMITS[name]
            valid &= F.char_length(text) <= limit
            checks.append(F.when(F.char_length(text) > limit, F.lit(f"{source} is longer than {limit} characters")))
        else:
            checks.append(F.when(text.isNotNull() & F.col(name).isNull(), F.lit(f"{source} {_failure(name)}")))
    return typed.select(
        *LINE_KEYS,
        "delivered_order_number",
        *ORDER_VALUE_COLUMNS,
        F.when(valid, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*checks))).alias("reasons"),
    )


def is_valid() -> Column:
    """True for a typed line that broke no rule."""
    return F.size("reasons") == 0


def valid_lines(typed: DataFrame) -> DataFrame:
    """Valid lines only: batch_id, line_number and the 13 typed stored columns."""
    return typed.filter(is_valid()).select(*LINE_KEYS, *ORDER_VALUE_COLUMNS)


def rejected_lines(typed: DataFrame) -> DataFrame:
    """Invalid lines only: batch_id, line_number, the order number as delivered, and the reasons."""
    return typed.filter(~is_valid()).select(
        *LINE_KEYS, F.col("delivered_order_number").alias("order_number"), "reasons"
    )
