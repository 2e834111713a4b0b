"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENTS = "clinical_events"
OUTCOMES = "mortality_outcomes"
FEATURE_MAP = "event_feature_map"
ADMISSIONS = "admissions"
DIAGNOSES = "diagnoses_icd"
PATIENT_MORTALITY = "patient_mortality"
EEG = "eeg_segments"
SAMPLE_LINES = "sample_lines"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS)


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OUTCOMES)


def feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEATURE_MAP)


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ADMISSIONS)


def diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DIAGNOSES)


def patient_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PATIENT_MORTALITY)


def eeg_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EEG)


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SAMPLE_LINES)


def nan_to_null(col: str = "value") -> F.Column:
    """The column with NaN replaced by SQL NULL."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(col)
