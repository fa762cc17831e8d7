"""Catalog views over the stored model that switch to a new version atomically.

A catalog can only alter one view at a time, so each view is first redefined to return either its old or its new rows,
depending on the generation number in a shared switch view. Incrementing that number performs the cutover, after which
the conditional definitions are replaced with the new ones. If a job fails at any point, all existing views show the
same version and the next run resumes from that state.
"""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from fundnav.plans.layers import MODEL_TABLES, layer_of, stored_name
from fundnav.session import map_concurrently
from fundnav.sources.warehouse import Warehouse

# Maps each view name to its SQL definition, or to None if the view does not exist.
ViewDefinitions = Mapping[str, str | None]

_SWITCH_VIEW_SQL = """SELECT * FROM (
{old}
) WHERE (SELECT generation FROM {switch}) < {generation}
UNION ALL
SELECT * FROM ({new}) WHERE (SELECT generation FROM {switch}) >= {generation}"""


def _select_from_parquet_sql(folder: str) -> str:
    return f"SELECT * FROM parquet.`{folder}`"


def _get_view_definition(spark: SparkSession, view: str) -> str | None:
    details = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {view}").collect()
        if spark.catalog.tableExists(view)
        else []
    )
    return next((row.data_type for row in details if row.col_name == "View Text"), None)


def _define(spark: SparkSession, view: str, statement: str | None) -> None:
    """Create, alter or drop a view. Avoids REPLACE, which drops the view first and briefly hides it from readers."""
    if statement is None:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
    elif spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {statement}")
    else:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {view.rpartition('.')[0]}")
        spark.sql(f"CREATE VIEW {view} AS {statement}")


def _have_same_columns(spark: SparkSession, old: str, new: str | None) -> bool:
    try:
        return new is not None and spark.sql(old).dtypes == spark.sql(new).dtypes
    except AnalysisException:
        return False


def switch_views(
    spark: SparkSession, old: ViewDefinitions, new: ViewDefinitions, switch: str
) -> None:
    """Switch views from their ``old`` to their ``new`` definitions by incrementing the generation in ``switch``.

    Removed views and views whose schema changes are dropped just before the cutover; new views are created after it.
    """
    changed_views = [view for view in new if old[view] != new[view]]
    if existing_views := [view for view in changed_views if old[view]]:
        if not spark.catalog.tableExists(switch):
            _define(spark, switch, "SELECT 0 AS generation")
        generation = spark.table(switch).first().generation + 1

        def prepare_cutover(view: str) -> None:
            conditional_sql = _SWITCH_VIEW_SQL.format(
                old=old[view], new=new[view], switch=switch, generation=generation
            )
            _define(
                spark,
                view,
                (
                    conditional_sql
                    if _have_same_columns(spark, old[view], new[view])
                    else None
                ),
            )

        map_concurrently(spark, prepare_cutover, existing_views)
        _define(spark, switch, f"SELECT {generation} AS generation")
    map_concurrently(spark, lambda view: _define(spark, view, new[view]), changed_views)


def create_catalog_view(
    spark: SparkSession, schema: str, name: str, folder: str
) -> None:
    """Create or update a persistent view over a Parquet folder, creating its schema if needed."""
    _define(spark, f"`{schema}`.`{name}`", _select_from_parquet_sql(folder))


def register_in_catalog(warehouse: Warehouse, prefix: str = "") -> None:
    """Point catalog views, such as ``presentation.dim_fund``, at the model tables as they are now, in one switch.

    ``prefix`` goes before the schema names, so that several environments can share one catalog. A table that the
    warehouse has withdrawn loses its view, unless that view points into another warehouse.
    """
    spark, old, new = warehouse.spark, {}, {}
    for table in MODEL_TABLES:
        view = f"`{prefix}{layer_of(table)}`.`{table}`"
        old[view] = _get_view_definition(spark, view)
        if stored_name(table) in warehouse:
            new[view] = _select_from_parquet_sql(warehouse.folder(stored_name(table)))
        elif f"`{warehouse.root}/" in (old[view] or ""):
            new[view] = None
    switch_views(spark, old, new, switch=f"`{prefix}publication`.`switch`")
