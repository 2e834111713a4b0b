"""SVMLight text: formatting and parsing sparse samples with built-in expressions.

A sample is a label followed by ``id:value`` pairs in ascending id order.
Values are rounded half up to six decimals and printed with exactly six.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.numeric import round_half_up

PAIR_TYPE = "array<struct<feature_id:int,feature_value:double>>"


def format_value(x: Column) -> Column:
    return F.format_string("%.6f", round_half_up(x, 6))


def format_pairs(features: Column) -> Column:
    """'id:value id:value ...' for pairs with a non-null value, in array order."""
    kept = F.filter(features, lambda p: p["feature_value"].isNotNull())
    return F.array_join(
        F.transform(
            kept,
            lambda p: F.concat(
                p["feature_id"].cast("string"), F.lit(":"), format_value(p["feature_value"])
            ),
        ),
        " ",
    )


def format_line(label: Column, features: Column, lead: Column | None = None) -> Column:
    """``[lead ]label[ pairs]`` with single spaces and no trailing space."""
    pairs = format_pairs(features)
    head = label.cast("string") if lead is None else F.concat_ws(" ", lead.cast("string"), label.cast("string"))
    return F.when(F.length(pairs) == 0, head).otherwise(F.concat_ws(" ", head, pairs))


# A decimal number: optional sign, digits, optional fraction.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
LINE_PATTERN = rf"^[01]( [0-9]+:{NUMBER})*$"
# The same, led by a decimal sample id (for example a patient id).
ID_LINE_PATTERN = rf"^[0-9]+ [01]( [0-9]+:{NUMBER})*$"


def parse_pairs(body: Column) -> Column:
    """Split the text after the label into an array of (feature_id, feature_value)."""
    tokens = F.filter(F.split(body, " "), lambda t: F.length(t) > 0)
    return F.transform(
        tokens,
        lambda t: F.struct(
            F.substring_index(t, ":", 1).try_cast("int").alias("feature_id"),
            F.substring_index(t, ":", -1).try_cast("double").alias("feature_value"),
        ),
    )
