"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fundnav.operators.joins import union_all
from fundnav.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read the table as a stream that picks up newly added files."""
    reader = create_stream_reader(spark).schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory unless the path is a glob. This glob also matches a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables, tagging each row with its ``source_table``. Fund rows get a null ``company_id``."""
    return union_all(
        df.select(F.lit(name).alias("source_table"), "*") for name, df in tables.items()
    )


def read_and_union_tables(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return union_tables({name: read_table(spark, data_dir, name) for name in names})


def stream_deliveries(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Read fund and company deliveries as a single stream so that they share one checkpoint."""
    names = ["fund_deltas", "company_deltas"]
    return union_tables(
        {name: stream_table(spark, data_dir, name, files_per_batch) for name in names}
    )
