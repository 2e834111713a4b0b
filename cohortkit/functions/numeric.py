"""Numerically stable probability expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)) without overflow for any z."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(
        F.exp(z) / (F.lit(1.0) + F.exp(z))
    )


def softmax(scores: Column) -> Column:
    """Softmax of an array of scores, shifted by the maximum before ``exp``."""
    m = F.array_max(scores)
    shifted = F.transform(scores, lambda s: F.exp(s - m))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda e: e / total)


def log_sum_exp(scores: Column) -> Column:
    """ln(sum(exp(s))) computed stably."""
    m = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.exp(s - m))
    return m + F.log(total)


def argmax(scores: Column) -> Column:
    """0-based index of the largest entry, the lowest index on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def round_half_up(x: Column, decimals: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10**decimals)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
