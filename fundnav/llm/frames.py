"""DataFrame utilities shared by the operators.

Every operator returns its input rows with result columns appended. An input column whose name matches a result column
(case-insensitively) is replaced; all other columns pass through, whatever their names.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundnav.llm.arrays import bounded_slices
from fundnav.operators.joins import join_lookup
from fundnav.sources.tables import table_path

ROW_COLUMN = "row"

# Default tokenization regexes for word separators and word characters. Individual operators may use their own.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def named(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(named(name), F.lit(""))


def literal_map(mapping: Mapping) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack each input row into the ``ROW_COLUMN`` struct to avoid name collisions with temporary columns."""
    return df.select(
        F.struct("*").alias(ROW_COLUMN),
        *[column.alias(name) for name, column in temp_columns.items()]
    )


def unpack_rows(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns from the ``ROW_COLUMN`` struct and append the result columns."""
    input_columns = [
        name
        for name in packed_df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *[F.col(ROW_COLUMN)[name].alias(name) for name in input_columns],
        *[column.alias(name) for name, column in result_columns.items()]
    )


def join_large_table(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "left"
) -> DataFrame:
    """Join a table that grows with the corpus. It is never broadcast, and the plan lets Spark split skewed keys."""
    return join_lookup(df, lookup_df.hint("merge"), join_keys, how)


def get_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_size`` bytes or list elements in ``column``, or a single row."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        for row_slice in bounded_slices(lengths.fill_null(0).to_numpy(), max_size):
            yield batch[row_slice]


def with_batch_results(
    df: DataFrame,
    input_column: str,
    batch_fn: Callable[[pa.Array], Sequence],
    result_ddl: str,
    batch_size: int = 1 << 20,
) -> DataFrame:
    """Apply ``batch_fn`` to Arrow batches of ``input_column`` and append the columns declared in ``result_ddl``."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_columns = [
        name for name in df.columns if name.lower() not in result_schema.names
    ]
    # PySpark parses a dot in a column name as field access, so use positional aliases while passing through Python.
    aliases = {
        name: str(index)
        for index, name in enumerate(
            dict.fromkeys([*passthrough_columns, input_column])
        )
    }
    input_df = df.select([named(name).alias(alias) for name, alias in aliases.items()])
    output_schema = StructType(
        [*input_df.schema[: len(passthrough_columns)], *result_schema]
    ).toNullable()
    output_names = output_schema.names
    result_types = to_arrow_schema(result_schema).types

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, aliases[input_column], batch_size):
            result_arrays = [
                pa.array(values, data_type)
                for values, data_type in zip(
                    batch_fn(batch[aliases[input_column]]), result_types
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(passthrough_columns)], *result_arrays],
                output_names,
            )

    return input_df.mapInArrow(append_results, output_schema).toDF(
        *passthrough_columns, *result_schema.names
    )
