"""Pack tokenized documents into training sequences, splitting only those that are too long (after Ding et al., 2024).

The result matches best-fit decreasing bin packing over the whole corpus rather than per partition. Only a histogram of
piece lengths is collected to the driver, which builds the packing plan. Each piece then looks up its position in the
plan by its rank among pieces of the same length.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.llm.best_fit import PackingPlan
from fundnav.llm.frames import ROW_COLUMN, named, pack_rows, unpack_rows
from fundnav.operators.numbering import with_row_number, partition_id_of
from fundnav.session import materialize


def split_into_pieces(
    docs: DataFrame, capacity: int, end_id: int | None = None
) -> DataFrame:
    """Split each document's ``token_ids`` into pieces of at most ``capacity`` tokens, one row per piece.

    ``end_id`` is appended before splitting. Only documents longer than ``capacity`` are split, with no limit on their
    length, and every piece but the last is full. Replaces ``token_ids`` with the piece's tokens and adds the zero-based
    ``piece`` index, its token offset in the document as ``start``, and its ``length``.
    A null array is treated as empty, and a document with no tokens yields one piece of length 0. Rows are processed
    independently, including duplicates, and empty input returns no rows.
    """
    end_tokens = F.lit([] if end_id is None else [end_id]).cast("array<int>")
    rows = pack_rows(
        docs, ids=F.coalesce(F.concat("token_ids", end_tokens), end_tokens)
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(capacity)
    )
    slices = F.transform(starts, lambda start: F.slice("ids", start + 1, capacity))
    row_without_tokens = F.col(ROW_COLUMN).withField("token_ids", F.lit(None))
    pieces = rows.select(
        row_without_tokens.alias(ROW_COLUMN), F.posexplode(slices).alias("piece", "ids")
    )
    return unpack_rows(
        pieces,
        piece=F.col("piece"),
        start=F.col("piece").cast("long") * capacity,
        length=F.size("ids").cast("long"),
        token_ids=F.col("ids"),
    )


def _locate_piece(plan: PackingPlan, length: Column, rank: Column) -> Column:
    @F.arrow_udf("sequence_id long, offset long")
    def locate(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.locate(lengths.to_numpy(), ranks.to_numpy()), ["sequence_id", "offset"]
        )

    return locate(length, rank)


def assign_sequences(
    pieces: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based and have no gaps.

    Pieces of equal length, including duplicate rows, are assigned in input order. A piece with a null or zero length
    is left unassigned and gets nulls; one longer than ``capacity`` raises an error. Empty input returns no rows.
    The rows are materialized once and shuffled once, without skew even if they all have the same length.
    """
    length = F.coalesce(named(length_column).cast("long"), F.lit(0))
    rows = materialize(
        pack_rows(pieces, length=length, row_id=F.monotonically_increasing_id())
    )
    non_empty_rows = rows.filter("length != 0")
    empty_rows = rows.filter("length = 0")
    # Group out-of-range lengths into one bucket, so the size of the collected histogram is bounded by the capacity.
    length_bucket = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    plan = PackingPlan(
        dict(non_empty_rows.groupBy(length_bucket).count().collect()), capacity
    )
    ranked_rows = with_row_number(
        non_empty_rows, ["length"], partition_id_of("row_id"), "row_id", "turn"
    )
    assigned_rows = ranked_rows.select(
        ROW_COLUMN,
        _locate_piece(plan, F.col("length"), F.col("turn") - 1).alias("place"),
    )
    all_rows = assigned_rows.unionByName(
        empty_rows.select(ROW_COLUMN), allowMissingColumns=True
    )
    return unpack_rows(
        all_rows, sequence_id=F.col("place.sequence_id"), offset=F.col("place.offset")
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``token_ids`` and the start ``offsets`` of its pieces.

    The offsets are needed to build an attention mask that prevents attention across document boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences = (
        assigned_pieces.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.flatten("pieces.token_ids").alias("token_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
