"""Delimited text: headed CSV with a fixed schema, headerless unquoted text, and
headed report folders.  Schemas are always given: inference would strip the
leading zeros of an all-digit code column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.dates import parse_date
from cohortkit.tables import nan_to_null

EVENT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_description", T.StringType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)

OUTCOME_CSV_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("label", T.IntegerType()),
    ]
)

FEATURE_MAP_CSV_SCHEMA = T.StructType(
    [T.StructField("idx", T.IntegerType()), T.StructField("event_id", T.StringType())]
)

ADMISSION_CSV_SCHEMA = T.StructType(
    [
        T.StructField("SUBJECT_ID", T.LongType()),
        T.StructField("HADM_ID", T.LongType()),
        T.StructField("ADMITTIME", T.TimestampNTZType()),
    ]
)

DIAGNOSIS_CSV_SCHEMA = T.StructType(
    [T.StructField("HADM_ID", T.LongType()), T.StructField("ICD9_CODE", T.StringType())]
)

MORTALITY_CSV_SCHEMA = T.StructType(
    [T.StructField("SUBJECT_ID", T.LongType()), T.StructField("MORTALITY", T.IntegerType())]
)

# Options shared by writer and reader so that text survives a round trip:
# quoted fields, doubled quotes, no whitespace trimming, empty field = null.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: list[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Headed CSV with a fixed schema and an optional column subset.

    ``multi_line`` allows quoted fields with line breaks, at the price of reading
    each file in one task; leave it off for files without such fields."""
    # An empty field without quotes is null and a quoted one is empty text; a null value that no
    # text holds keeps the two apart.
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0001").option("multiLine", str(multi_line).lower())
    df = reader.schema(schema).csv(path)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str, header: list[str] | None = None, sep: str = ",") -> None:
    """Headed CSV folder, replacing earlier output; ``header`` renames the columns.  Files are of
    bounded length, since one with line breaks inside fields must be read in one task."""
    out = df.toDF(*header) if header else df
    out.write.mode("overwrite").option("maxRecordsPerFile", 1_000_000).options(**CSV_OPTIONS).option("sep", sep).csv(path)


def read_events_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headed event files: codes stay text, ``timestamp`` becomes ``event_date``, NaN
    values become null."""
    df = read_csv(spark, path, EVENT_CSV_SCHEMA, multi_line=multi_line).withColumnRenamed(
        "timestamp", "event_date"
    )
    return df.select("patient_id", "event_id", "event_description", "event_date", nan_to_null("value"))


def read_admissions_csv(spark: SparkSession, path: str, schema: T.StructType = ADMISSION_CSV_SCHEMA) -> DataFrame:
    """Headed admission files, renamed to subject_id, hadm_id, admit_time (only the
    columns named in ``schema`` are read; pass a longer schema for more)."""
    df = read_csv(spark, path, schema)
    return df.select([F.col(c).alias(c.lower()) for c in df.columns]).withColumnRenamed("admittime", "admit_time")


def read_diagnoses_csv(spark: SparkSession, path: str, schema: T.StructType = DIAGNOSIS_CSV_SCHEMA) -> DataFrame:
    """Headed diagnosis files; codes stay text so leading zeros survive."""
    df = read_csv(spark, path, schema)
    return df.select([F.col(c).alias(c.lower()) for c in df.columns])


def read_mortality_csv(spark: SparkSession, path: str) -> DataFrame:
    df = read_csv(spark, path, MORTALITY_CSV_SCHEMA)
    return df.select(F.col("SUBJECT_ID").alias("subject_id"), F.col("MORTALITY").alias("mortality"))


def read_outcomes_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, OUTCOME_CSV_SCHEMA).withColumnRenamed("timestamp", "outcome_date")


def read_feature_map_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, FEATURE_MAP_CSV_SCHEMA).withColumnRenamed("idx", "feature_id")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless, unquoted text: every line is split at every ``sep``; the first
    fields are typed by ``schema`` (dates as yyyy-MM-dd), extra fields dropped, and
    empty or unparsable fields become null."""
    fields = F.split(F.col("value"), sep if sep != "|" else r"\|")
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.try_element_at(fields, F.lit(i + 1))
        raw = F.when(raw != "", raw)
        if isinstance(f.dataType, T.DateType):
            typed = parse_date(raw)
        elif isinstance(f.dataType, T.StringType):
            typed = raw
        else:
            typed = raw.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
    return spark.read.text(path).select(*cols)


EVENT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_description", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def read_events_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated event text into typed event columns."""
    return read_delimited(spark, path, EVENT_TEXT_SCHEMA)


INDEX_DATE_HEADER = ["patient_id", "indx_date"]
INDEX_DATE_SCHEMA = T.StructType(
    [T.StructField("patient_id", T.LongType()), T.StructField("indx_date", T.DateType())]
)


def write_index_dates(index: DataFrame, path: str) -> None:
    """Index dates as a headed comma-separated folder 'patient_id,indx_date'."""
    write_csv(index.select("patient_id", "index_date"), path, INDEX_DATE_HEADER)


def read_index_dates(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, INDEX_DATE_SCHEMA).withColumnRenamed("indx_date", "index_date")


PREDICTION_HEADER = ["SUBJECT_ID", "MORTALITY"]
PREDICTION_SCHEMA = T.StructType(
    [T.StructField("SUBJECT_ID", T.LongType()), T.StructField("MORTALITY", T.DoubleType())]
)


def write_predictions(pred: DataFrame, path: str, key: str = "subject_id", score: str = "mortality") -> None:
    """Headed 'SUBJECT_ID,MORTALITY' file; ids travel with their rows."""
    write_csv(pred.select(key, score), path, PREDICTION_HEADER)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PREDICTION_SCHEMA).select(
        F.col("SUBJECT_ID").alias("subject_id"), F.col("MORTALITY").alias("mortality")
    )


def write_text_lines(lines: DataFrame, path: str, order: list[str], text: str = "line") -> None:
    """One text line per row, in the total order ``order`` across the output files."""
    lines.orderBy(*order).select(text).write.mode("overwrite").text(path)
