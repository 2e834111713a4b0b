"""Tables and views in a folder, which any later session can query by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFINITIONS = "definitions"

#: The cohorts as views over the tables; a null outcome id matches nobody.
COHORT_VIEWS = {
    "dead_events": "SELECT patient_id, event_id, event_date FROM events e"
    " WHERE EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)",
    "alive_events": "SELECT patient_id, event_id, event_date FROM events e"
    " WHERE NOT EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)",
}


def store_tables(tables: Mapping[str, DataFrame], views: Mapping[str, str], folder: str) -> None:
    """Write ``tables`` and the SQL text of ``views`` over them to ``folder``, replacing what an
    earlier call stored there under the same names.  The definitions are written last, so a
    session never finds a table that is not complete."""
    folder = folder.rstrip("/")
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    rows = [(k, name, views.get(name)) for k, name in enumerate([*tables, *views])]
    definitions = spark.createDataFrame(rows, "position int, name string, query string")
    definitions.coalesce(1).write.mode("overwrite").json(f"{folder}/{DEFINITIONS}")


def _forget(spark: SparkSession, name: str) -> None:
    """Remove a name from the catalog, but no stored rows."""
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table, whose rows would be deleted with its name")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def attach_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Make everything stored in ``folder`` queryable by name in this session, and return the kind
    (table or view) of each name.

    Tables stay in the folder: rows inserted into them are stored there, and dropping a name leaves
    them in place.  Views are evaluated when they are queried.  Temporary views, views and external
    tables of the same names are replaced; a managed table of such a name is an error.
    """
    folder = folder.rstrip("/")
    schema = "position int, name string, query string"
    kinds = {}
    for row in spark.read.schema(schema).json(f"{folder}/{DEFINITIONS}").orderBy("position").collect():
        _forget(spark, row.name)
        if row.query:
            spark.sql(f"CREATE VIEW {row.name} AS {row.query}")
        else:
            spark.catalog.createTable(row.name, path=f"{folder}/{row.name}", source="parquet")
        kinds[row.name] = "view" if row.query else "table"
    return kinds
