"""Reading SVMLight sample lines into sparse pairs, with malformed lines set aside.

A valid line, ignoring trailing blanks, is a label '0' or '1' followed by
zero or more ' id:value' pairs, ids decimal integers below the fixed width
and strictly ascending, values decimal numbers.  Spark's own ``libsvm``
source rejects index 0 and cannot report malformed lines, so the parsing is
done with built-in string and array expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.svmlight import ID_LINE_PATTERN, LINE_PATTERN, parse_pairs

# Default number of feature ids of a sample line (ids 0 to 3189).
DEFAULT_WIDTH = 3190


def _ascending(ids):
    """Strictly ascending, in one pass over neighbouring pairs."""
    n = F.size(ids)
    k = F.greatest(n - 1, F.lit(0))
    steps = F.zip_with(F.slice(ids, 2, k), F.slice(ids, 1, k), lambda a, b: a > b)
    return F.when(n <= 1, F.lit(True)).otherwise(F.forall(steps, lambda ok: ok))


def parse_sample_lines(
    lines: DataFrame, width: int = DEFAULT_WIDTH, text: str = "line", leading_id: bool = False
) -> DataFrame:
    """Add ``valid``, ``label`` and ``features`` to every row of ``lines`` (and
    ``sample_id`` when each line is led by an id)."""
    raw = F.rtrim(F.col(text))
    if leading_id:
        sample_id = F.substring_index(raw, " ", 1)
        trimmed = F.substring(raw, F.length(sample_id) + 2, 1 << 30)
        well_formed = F.coalesce(raw.rlike(ID_LINE_PATTERN), F.lit(False))
    else:
        trimmed = raw
        well_formed = F.coalesce(raw.rlike(LINE_PATTERN), F.lit(False))
    pairs = parse_pairs(F.substring(trimmed, 3, 1 << 30))
    parsed = lines.withColumn("_pairs", F.when(well_formed, pairs)).withColumn(
        "_ids", F.transform(F.col("_pairs"), lambda p: p["feature_id"])
    )
    ids_col = F.col("_ids")
    valid = well_formed & F.coalesce(
        F.forall(ids_col, lambda i: i.isNotNull() & (i >= 0) & (i < width)) & _ascending(ids_col),
        F.lit(False),
    )
    extra = [F.when(valid, F.substring_index(raw, " ", 1).try_cast("long")).alias("sample_id")] if leading_id else []
    return parsed.select(
        "*",
        *extra,
        valid.alias("valid"),
        F.when(valid, F.substring(trimmed, 1, 1).cast("int")).alias("label"),
        F.when(valid, F.col("_pairs")).alias("features"),
    ).drop("_pairs", "_ids")


def _rows_where(df: DataFrame, cond, cols: list) -> DataFrame:
    """Rows of ``df`` meeting ``cond`` as an explode of a 0- or 1-element array: the
    optimizer cannot push this below the projection that computes ``cond``."""
    one = F.array(F.struct(*cols))
    return df.select(F.explode(F.filter(one, lambda _: cond)).alias("r")).select("r.*")


def read_svmlight(lines: DataFrame, width: int = DEFAULT_WIDTH, key: str = "line_no"):
    """Split sample lines into (valid samples, quarantined lines).

    Rows repeating a ``key`` are copies and give one row.  Valid samples have
    ``key``, ``split``, ``label`` and ``features``; quarantined lines keep
    ``key``, ``split`` and the text.  The parse runs once per line: each side is
    selected by ``_rows_where`` rather than a filter.
    """
    parsed = parse_sample_lines(lines.distinct(), width)
    valid = F.col("valid")
    good = _rows_where(
        parsed, valid, [F.col(key), F.col("split"), F.col("label").cast("int").alias("label"), F.col("features")]
    )
    bad = _rows_where(parsed, ~valid, [F.col(key), F.col("split"), F.col("line")])
    return good, bad
