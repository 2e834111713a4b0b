"""What each quality filter removes, alone and after others, in every order of the filters."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.term_matrix import row_totals, term_matrix
from cohortkit.tables import read_table
from cohortkit.workspace import job_dir

#: When a text fails: A too short, B repetitive, C too many capitals, D holds symbols of markup or
#: code.  E, a copy of a document with a smaller doc_id, depends on the other texts.
FAILS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * characters",
    "D": "has_symbols",
}
FILTERS = (*FAILS, "E")


def _failures(docs: DataFrame, work_dir: str) -> DataFrame:
    """(doc_id, part, digest, fails, n): the letters of the filters A to D that each text fails;
    ``n`` rows agree in all of it."""
    text = F.coalesce("text", F.lit(""))
    described = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
        F.char_length(text).alias("characters"),
        text.rlike("[#$%&*|]").alias("has_symbols"),
        text.alias("text"),
    )
    rows = row_totals(term_matrix(described, work_dir))
    fails = F.concat(*[F.when(F.expr(rule), letter).otherwise("") for letter, rule in FAILS.items()])
    return rows.groupBy("doc_id", "part", "digest", fails.alias("fails")).agg(F.count("*").alias("n"))


def _with_copies(rows: DataFrame) -> DataFrame:
    """(part, fails, documents, good, toxic): rows added up, after E was added to the failures of all
    but the smallest doc_id of each text.  Copies are added up before they meet, so a text in very
    many documents is no large group."""
    same = ["digest", "part", "fails", "good", "toxic"]
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    groups = rows.groupBy(*same).agg(
        F.sum("n").alias("n"), F.min(named).alias("first"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("unnamed")
    )
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    lone = F.when(F.col("first.doc_id") == F.col("smallest"), F.col("first.n")).otherwise(0) + F.coalesce("unnamed", F.lit(0))
    groups = groups.withColumn("smallest", smallest).withColumn("lone", F.when(F.col("first").isNull(), F.col("n")).otherwise(lone))
    kinds = F.array(
        F.struct(F.col("fails"), F.col("lone").alias("n")),
        F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - F.col("lone")).alias("n")),
    )
    kinds = groups.select("part", "good", "toxic", F.inline(kinds)).where("n > 0")
    sums = [F.sum("n").alias("documents"), *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic"))]
    return kinds.groupBy("part", "fails").agg(*sums)


def audit_filters(docs: DataFrame, labels: DataFrame, work_dir: str | None = None) -> DataFrame:
    """How five text filters interact on ``docs`` (doc_id long, source string, text string), judged by
    ``labels`` (doc_id long, quality int, toxic int).

    Returns a row for each ``part`` (source, empty for null), each order of the five filters
    (``filter_order``) and each ``step`` in it, with numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed by it and labelled so), and ``shapley``, what
    its filter removes over all orders: divided by their number, its fair share of all removals.

    A document counts as a copy (filter E) if a smaller doc_id has the identical text, whether that
    document stays or not.  Null texts are empty ones.  A row without a doc_id is never a copy, has
    no labels and makes no other row a copy; repeated rows all count, none as a copy of another.  Of
    repeated labels the larger value counts.  Further columns are ignored, and an empty table gives
    no rows.
    """
    rows = _failures(docs, work_dir or job_dir(docs.sparkSession, "filter_audit"))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    flags = [F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    kinds = _with_copies(rows.join(marks, "doc_id", "left").select(*rows.columns, *flags))

    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = kinds.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.expr(f"sequence(1, {len(FILTERS)})")))
    steps = (
        steps.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("failed", F.expr("contains(fails, filter)"))
        .withColumn("gone", F.expr("translate(fails, substring(filter_order, 1, step - 1), '') <> fails"))
    )
    removed = F.expr("failed AND NOT gone")
    number = lambda condition, of="documents": F.sum(F.when(condition, F.col(of)).otherwise(0))
    counts = steps.groupBy("part", "filter_order", "step", "filter").agg(
        number(F.expr("NOT failed AND NOT gone")).alias("kept"),
        number(removed).alias("removed"),
        number(F.expr("failed AND gone")).alias("redundant"),
        number(F.expr("fails = filter")).alias("unique_fails"),
        number(removed, "good").alias("good_lost"),
        number(removed, "toxic").alias("toxic_lost"),
    )
    return counts.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interaction on ``documents``."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
