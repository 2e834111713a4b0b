"""cohortkit: longitudinal event analytics on Spark.

Turns coded event histories (patients, codes, dates, values) and their
outcomes into cohort statistics, windowed and scaled sparse features,
visit sequences, repeatable samples, trained classifiers, scores and
evaluation tables.  Everything is expressed with DataFrames, Spark SQL,
MLlib and, where a sequential or numeric kernel is needed, Arrow-batched
pandas functions running inside Spark tasks.
"""

__version__ = "0.1.0"
