"""Feature jobs: index dates, observation window, family and count features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import tables
from cohortkit.functions.svmlight import format_line
from cohortkit.operators import cohorts as C
from cohortkit.operators import features as FT
from cohortkit.operators import sampling as S
from cohortkit.operators.ordering import with_ordinal
from cohortkit.sources import delimited as IO
from cohortkit.workspace import job_dir, save_and_reload


def _ev(spark, data_dir):
    return tables.events(spark, data_dir), tables.outcomes(spark, data_dir)


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working columns of the event log, NaN values as null."""
    return FT.project_events(tables.events(spark, data_dir))


def filter_family(spark: SparkSession, data_dir: str, prefix: str = "DIAG") -> DataFrame:
    """Events whose code starts with ``prefix`` (default 'DIAG')."""
    return FT.filter_family(tables.events(spark, data_dir), prefix)


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a value that is neither null nor NaN."""
    return FT.drop_missing_values(tables.events(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event rows over all five columns (NaN equals NaN, null equals null)."""
    return tables.events(spark, data_dir).distinct()


def index_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per patient: 30 days before death if deceased, else the last event date; also
    written as a headed 'patient_id,indx_date' file."""
    out = job_dir(spark, "index_dates", out_dir)
    index = save_and_reload(C.index_dates(*_ev(spark, data_dir)), f"{out}/table")
    IO.write_index_dates(index, f"{out}/index_dates")
    return index


def align_to_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events with their index date and signed days before it."""
    ev, out = _ev(spark, data_dir)
    index = save_and_reload(C.index_dates(ev, out), job_dir(spark, "align_to_index", out_dir))
    return FT.align_to_index(ev, index)


def windowed_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events 0 to 2000 days before the index date, joined when they are read.  The index dates
    are stored first, so that the join can split a patient with very many events."""
    return FT.observation_window(align_to_index(spark, data_dir, out_dir))


def observation_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events 0 to 2000 days before the index date; also written as a headed file."""
    out = job_dir(spark, "observation_window", out_dir)
    windowed = save_and_reload(windowed_events(spark, data_dir, f"{out}/index_dates"), f"{out}/table")
    IO.write_csv(windowed, f"{out}/windowed_events")
    return windowed


def union_cohorts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aligned events of both cohorts as one bag with a 0/1 cohort label."""
    ev, out = _ev(spark, data_dir)
    index = save_and_reload(C.with_label(C.index_dates(ev, out), out), job_dir(spark, "union_cohorts", out_dir))
    return FT.align_to_index(ev, index).select(
        "patient_id", "event_id", "event_date", "value", "index_date", "days_before", "label"
    )


def aggregate_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and code in the window: sums for DIAG/DRUG, counts for LAB."""
    return FT.aggregate_by_family(FT.windowed_days(*_ev(spark, data_dir)))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family aggregates with codes replaced by feature-map ids."""
    agg = FT.aggregate_by_family(FT.windowed_days(*_ev(spark, data_dir)))
    return FT.encode_features(agg, tables.feature_map(spark, data_dir))


def normalize_by_max(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encoded family features divided by each feature's maximum; also written as a
    headed file."""
    out = job_dir(spark, "normalize_by_max", out_dir)
    scaled = save_and_reload(FT.normalize_by_max(encode_features(spark, data_dir)), f"{out}/table")
    IO.write_csv(scaled, f"{out}/features")
    return scaled


def features_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, scaled family features per patient as of the index date."""
    ev, out = _ev(spark, data_dir)
    return FT.features_by_family(ev, out, tables.feature_map(spark, data_dir))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of each family feature: patients, deceased patients, scaling maximum
    and mean scaled value."""
    return FT.feature_statistics(encode_features(spark, data_dir), tables.outcomes(spark, data_dir))


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per patient that has family features."""
    return FT.patient_labels(features_by_family(spark, data_dir))


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, label and sorted (feature_id, feature_value) pairs."""
    return FT.sparse_vectors(features_by_family(spark, data_dir))


def write_svmlight_lines(vectors: DataFrame) -> DataFrame:
    """SVMLight text with and without a leading patient id."""
    return vectors.select(
        "patient_id",
        "label",
        format_line(F.col("label"), F.col("features")).alias("line"),
        format_line(F.col("label"), F.col("features"), F.col("patient_id")).alias("id_line"),
    )


def write_svmlight(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Family features of each patient formatted as SVMLight lines, written as a
    label-line file and an id-line file, patients ascending."""
    out = job_dir(spark, "write_svmlight", out_dir)
    lines = save_and_reload(write_svmlight_lines(sparse_vectors(spark, data_dir)), f"{out}/table")
    IO.write_text_lines(lines, f"{out}/features.train", ["patient_id"], "line")
    IO.write_text_lines(lines, f"{out}/features.deliverable", ["patient_id"], "id_line")
    return lines


def aggregate_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per patient and code in the window, the number of valued rows; stored ordered
    by patient and code."""
    out = job_dir(spark, "aggregate_counts", out_dir)
    counts = FT.aggregate_counts(FT.windowed_days(*_ev(spark, data_dir)))
    return save_and_reload(counts.orderBy("patient_id", "event_id"), out)


def vocabulary_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """In-window codes numbered from 0 in ascending code order; stored as
    space-separated 'id code' lines."""
    out = job_dir(spark, "vocabulary_sorted", out_dir)
    counts = FT.aggregate_counts(FT.windowed_days(*_ev(spark, data_dir)))
    vocab = save_and_reload(FT.vocabulary_sorted(counts), f"{out}/table")
    IO.write_text_lines(
        vocab.select("feature_id", F.concat_ws(" ", "feature_id", "event_id").alias("line")),
        f"{out}/vocabulary",
        ["feature_id"],
    )
    return vocab


def features_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled count features scaled by each feature's maximum."""
    return FT.features_by_count(*_ev(spark, data_dir))


def labelled_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per patient, label and sorted count-feature pairs; stored as 'label id:value'
    lines, patients ascending."""
    out = job_dir(spark, "labelled_samples", out_dir)
    samples = save_and_reload(FT.sparse_vectors(features_by_count(spark, data_dir)), f"{out}/table")
    IO.write_text_lines(
        samples.select("patient_id", format_line(F.col("label"), F.col("features")).alias("line")),
        f"{out}/samples",
        ["patient_id"],
    )
    return samples


def train_test_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed 80/20 split of the labelled patients (seed 6505); the labelled sample
    lines are written to a train and a test folder."""
    out = job_dir(spark, "train_test_split", out_dir)
    samples = FT.sparse_vectors(features_by_count(spark, data_dir))
    lines = samples.select(
        "patient_id", format_line(F.col("label"), F.col("features")).alias("line")
    )
    split = save_and_reload(S.train_test_split(lines), f"{out}/table")
    for name in ("train", "test"):
        IO.write_text_lines(split.where(F.col("split") == name), f"{out}/{name}", ["patient_id"])
    return split.select("patient_id", "split")


def ordered_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windowed, labelled, valued events in total order with their position, also
    written in that order to a comma-separated folder."""
    rows = union_cohorts(spark, data_dir).where(
        F.col("event_id").isNotNull()
        & F.col("days_before").between(0, FT.OBSERVATION_WINDOW_DAYS)
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    ).select("patient_id", "event_id", "days_before", "value", "label")
    ranked = with_ordinal(rows, ["patient_id", "event_id", "days_before", "value"], "_pos")
    ordered = ranked.select(
        (F.col("_pos") + 1).alias("position"), "patient_id", "event_id", "days_before", "value", "label"
    )
    out = job_dir(spark, "ordered_export", out_dir)
    IO.write_csv(ordered.orderBy("position"), out)
    return ordered


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of the labelled patients in patient order."""
    patients = save_and_reload(patient_labels(spark, data_dir), job_dir(spark, "labelled_patients"))
    return S.kfold_assign(patients, 5)


def shuffle_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five keyed random 80/20 splits of the labelled patients (seed 0)."""
    patients = save_and_reload(patient_labels(spark, data_dir), job_dir(spark, "labelled_patients"))
    return S.shuffle_splits(patients, 5, 0.2, 0)


# ---------------------------------------------------------------- oracle SQL

_INDEX = """first_out AS (
  SELECT patient_id, min(outcome_date) AS outcome_date
  FROM mortality_outcomes WHERE patient_id IS NOT NULL GROUP BY patient_id),
idx AS (
  SELECT patient_id, CAST(outcome_date - 30 AS DATE) AS index_date FROM first_out
  UNION ALL
  SELECT e.patient_id, max(e.event_date) FROM clinical_events e
  WHERE e.event_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM first_out f WHERE f.patient_id = e.patient_id)
  GROUP BY e.patient_id)"""

_ALIGNED = f"""{_INDEX},
aligned AS (
  SELECT e.patient_id, e.event_id, e.event_date, e.value, idx.index_date,
         CAST(idx.index_date - e.event_date AS INTEGER) AS days_before
  FROM clinical_events e JOIN idx USING (patient_id))"""

_WINDOW = f"""{_ALIGNED},
win AS (
  SELECT patient_id, event_id, event_date,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM aligned WHERE days_before BETWEEN 0 AND 2000)"""

_FAMILY = f"""{_WINDOW},
agg AS (
  SELECT patient_id, event_id,
         CASE WHEN starts_with(event_id, 'LAB') THEN CAST(count(*) AS DOUBLE) ELSE sum(value) END AS value
  FROM win
  WHERE value IS NOT NULL AND (starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG')
                               OR starts_with(event_id, 'LAB'))
  GROUP BY patient_id, event_id),
enc AS (SELECT a.patient_id, m.feature_id, a.value FROM agg a JOIN event_feature_map m USING (event_id)),
mx AS (SELECT feature_id, max(value) AS m FROM enc GROUP BY feature_id),
scaled AS (
  SELECT enc.patient_id, enc.feature_id,
         CASE WHEN mx.m = 0 THEN NULL ELSE enc.value / mx.m END AS feature_value
  FROM enc JOIN mx USING (feature_id)),
feats AS (
  SELECT s.patient_id, CASE WHEN f.patient_id IS NULL THEN 0 ELSE 1 END AS label,
         s.feature_id, s.feature_value
  FROM scaled s LEFT JOIN first_out f USING (patient_id))"""

_COUNTS = f"""{_WINDOW},
counts AS (
  SELECT patient_id, event_id, count(*) AS n_events FROM win
  WHERE event_id IS NOT NULL AND value IS NOT NULL GROUP BY patient_id, event_id),
vocab AS (
  SELECT event_id, CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS feature_id
  FROM (SELECT DISTINCT event_id FROM counts)),
cmx AS (SELECT event_id, max(n_events) AS m FROM counts GROUP BY event_id),
cfeats AS (
  SELECT c.patient_id, CASE WHEN f.patient_id IS NULL THEN 0 ELSE 1 END AS label, v.feature_id,
         c.n_events / cmx.m AS feature_value
  FROM counts c JOIN vocab v USING (event_id) JOIN cmx USING (event_id)
  LEFT JOIN first_out f USING (patient_id))"""

INDEX_DATES_SQL = f"WITH {_INDEX} SELECT patient_id, index_date FROM idx"
ALIGN_TO_INDEX_SQL = f"WITH {_ALIGNED} SELECT * FROM aligned"
OBSERVATION_WINDOW_SQL = f"WITH {_WINDOW} SELECT * FROM win"
UNION_COHORTS_SQL = f"""WITH {_ALIGNED}
SELECT a.*, CASE WHEN f.patient_id IS NULL THEN 0 ELSE 1 END AS label
FROM aligned a LEFT JOIN first_out f USING (patient_id)"""
AGGREGATE_BY_FAMILY_SQL = f"WITH {_FAMILY} SELECT * FROM agg"
ENCODE_FEATURES_SQL = f"WITH {_FAMILY} SELECT * FROM enc"
NORMALIZE_BY_MAX_SQL = f"WITH {_FAMILY} SELECT * FROM scaled"
FEATURES_BY_FAMILY_SQL = f"WITH {_FAMILY} SELECT * FROM feats"
FEATURE_STATISTICS_SQL = f"""WITH {_FAMILY}
SELECT e.feature_id, count(*) AS n_patients,
       CAST(sum(CASE WHEN f.patient_id IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS n_deceased,
       max(e.value) AS max_value,
       CASE WHEN max(e.value) <> 0 THEN avg(e.value) / max(e.value) END AS mean_feature_value
FROM enc e LEFT JOIN first_out f USING (patient_id) GROUP BY e.feature_id"""
PATIENT_LABELS_SQL = f"WITH {_FAMILY} SELECT DISTINCT patient_id, label FROM feats"
SPARSE_VECTORS_SQL = f"""WITH {_FAMILY}
SELECT patient_id, label,
       list({{'feature_id': feature_id, 'feature_value': feature_value}} ORDER BY feature_id) AS features
FROM feats GROUP BY patient_id, label"""
_PAIR_TEXT = "CAST(feature_id AS VARCHAR) || ':' || printf('%.6f', floor(feature_value * 1000000 + 0.5) / 1000000)"
WRITE_SVMLIGHT_SQL = f"""WITH {_FAMILY},
pairs AS (
  SELECT patient_id, label,
         string_agg(CASE WHEN feature_value IS NOT NULL THEN {_PAIR_TEXT} END, ' ' ORDER BY feature_id) AS pairs
  FROM feats GROUP BY patient_id, label)
SELECT patient_id, label,
       CASE WHEN pairs IS NULL OR pairs = '' THEN CAST(label AS VARCHAR) ELSE CAST(label AS VARCHAR) || ' ' || pairs END AS line,
       CAST(patient_id AS VARCHAR) || ' ' ||
       CASE WHEN pairs IS NULL OR pairs = '' THEN CAST(label AS VARCHAR) ELSE CAST(label AS VARCHAR) || ' ' || pairs END AS id_line
FROM pairs"""
AGGREGATE_COUNTS_SQL = f"WITH {_COUNTS} SELECT * FROM counts"
VOCABULARY_SORTED_SQL = f"WITH {_COUNTS} SELECT * FROM vocab"
FEATURES_BY_COUNT_SQL = f"WITH {_COUNTS} SELECT * FROM cfeats"
LABELLED_SAMPLES_SQL = f"""WITH {_COUNTS}
SELECT patient_id, label,
       list({{'feature_id': feature_id, 'feature_value': feature_value}} ORDER BY feature_id) AS features
FROM cfeats GROUP BY patient_id, label"""
TRAIN_TEST_SPLIT_SQL = f"""WITH {_COUNTS}
SELECT patient_id,
       CASE WHEN ('0x' || substr(md5('6505:' || CAST(patient_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 <= 0.2
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT patient_id FROM cfeats)"""
ORDERED_EXPORT_SQL = f"""WITH {_ALIGNED},
rows AS (
  SELECT a.patient_id, a.event_id, a.days_before, a.value,
         CASE WHEN f.patient_id IS NULL THEN 0 ELSE 1 END AS label
  FROM aligned a LEFT JOIN first_out f USING (patient_id)
  WHERE a.event_id IS NOT NULL AND a.days_before BETWEEN 0 AND 2000
    AND a.value IS NOT NULL AND NOT isnan(a.value))
SELECT row_number() OVER (ORDER BY patient_id, event_id, days_before, value) AS position, *
FROM rows"""
KFOLD_ASSIGN_SQL = f"""WITH {_FAMILY},
p AS (SELECT DISTINCT patient_id FROM feats),
r AS (SELECT patient_id, row_number() OVER (ORDER BY patient_id) - 1 AS pos, count(*) OVER () AS n FROM p)
SELECT patient_id,
       CAST(CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
                 ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM r"""
SHUFFLE_SPLITS_SQL = f"""WITH {_FAMILY},
p AS (SELECT DISTINCT patient_id FROM feats),
d AS (SELECT i.iteration, i.patient_id,
             ('0x' || substr(md5('0:' || CAST(i.iteration AS VARCHAR) || ':' || CAST(i.patient_id AS VARCHAR)), 1, 8))::BIGINT AS draw
      FROM (SELECT patient_id, unnest([0, 1, 2, 3, 4]) AS iteration FROM p) i),
r AS (SELECT *, row_number() OVER (PARTITION BY iteration ORDER BY draw, patient_id) AS pos,
             count(*) OVER (PARTITION BY iteration) AS n FROM d)
SELECT iteration, patient_id, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r"""
PROJECT_EVENTS_SQL = """SELECT patient_id, event_id, event_date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM clinical_events"""
FILTER_FAMILY_SQL = "SELECT * FROM clinical_events WHERE starts_with(event_id, 'DIAG')"
DROP_MISSING_VALUES_SQL = "SELECT * FROM clinical_events WHERE value IS NOT NULL AND NOT isnan(value)"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM clinical_events"
