"""Sample sources to match target weights, with exact word counts.

Each document gets a hash-based sort key, which gives every source a deterministic random order. A source is repeated
for as many full epochs as its word budget allows, followed by a partial epoch that ends at the word where the prefix
sum of document sizes reaches the budget.

The keys are uniformly distributed, so equal-width key ranges stay balanced even when source sizes are skewed. One
window computes the prefix sum within each range, and a second window over the per-range totals of each source
computes the range offsets.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundnav.llm.frames import (
    NON_WHITESPACE_PATTERN,
    ROW_COLUMN,
    WHITESPACE_PATTERN,
    literal_map,
    join_large_table,
    named,
    pack_rows,
    get_parallelism,
    text_or_empty,
    unpack_rows,
)
from fundnav.session import materialize

_RANGES_PER_TASK = 8


def _with_rank(sources: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` in code point order, nulls last. Collects only one summary row per partition."""
    position_columns = {
        "part": F.spark_partition_id(),
        "rank": F.monotonically_increasing_id(),
    }
    sorted_sources = materialize(
        sources.orderBy(F.asc_nulls_last("source")).withColumns(position_columns)
    )
    partition_stats = sorted(
        sorted_sources.groupBy("part").agg(F.min("rank"), F.count("*")).collect()
    )
    partition_offsets = accumulate(
        (count for _, _, count in partition_stats), initial=0
    )
    rank_shifts = {
        partition_id: offset - min_rank
        for (partition_id, min_rank, _), offset in zip(
            partition_stats, partition_offsets
        )
    } or {0: 0}
    return sorted_sources.withColumn(
        "rank", F.col("rank") + literal_map(rank_shifts)[F.col("part")]
    )


def _with_weight(
    sources: DataFrame, weights: Sequence[float] | Mapping[str, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        return sources.withColumn(
            "weight", F.coalesce(literal_map(weights)[F.col("source")], F.lit(0))
        )
    return _with_rank(sources).withColumn(
        "weight", F.lit(list(weights))[F.col("rank") % len(weights)]
    )


def _with_target(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight").cast("double")
    allocation, prev_capped_count = F.lit(0.0), -1
    while True:
        is_capped = cap < allocation
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        capped_count, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), remaining_budget, F.sum(F.when(~is_capped, weight))
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(allocation, cap.cast("double")))
        allocation = weight * remaining_words / uncapped_weight
        prev_capped_count = capped_count


def _exclusive_running_size(partition_column: str, order_column: str) -> Column:
    running_window = (
        Window.partitionBy(partition_column)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(running_window) - F.col("size")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str, float],
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many words to sample from each document.

    Adds the document's word count as ``size``, its source's ``source_size`` and ``target``, and the number of words
    to sample as ``taken``.

    ``weights`` is either a mapping from source to weight, with unlisted sources defaulting to 0, or a sequence that is
    cycled over the sources in code point order. The total budget is ``share`` times the corpus word count, and each
    source is capped at ``max_epochs`` times its own word count. The words sampled from a source, including repeats,
    sum exactly to its rounded target. The result is deterministic.

    Null text has zero words. A null source is treated as a separate source and sorts last. Duplicate rows and rows
    with a null id are counted like any other. Long texts are not truncated, and empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_epochs) < 0:
        raise ValueError(
            "There must be a weight, and no weight, share or number of epochs may be negative."
        )
    text = text_or_empty(text_column)
    num_ranges = _RANGES_PER_TASK * get_parallelism(docs.sparkSession)
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), named(id_column), text), 1)
    word_count = F.regexp_count(text, F.lit(f"{NON_WHITESPACE_PATTERN}+")).cast("long")
    rows = pack_rows(docs, source=named(source_column), size=word_count, key=sort_key)
    rows = rows.withColumn("step", F.expr(f"key div {2**63 // num_ranges + 1}"))
    rows = rows.withColumn("range", F.concat_ws(":", "step", "source"))

    range_totals = materialize(
        rows.groupBy("source", "step", "range").agg(F.sum("size").alias("size"))
    )
    sources = _with_weight(
        range_totals.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = _with_target(sources, share, max_epochs).select(
        "source", "source_size", "target"
    )
    range_offsets = join_large_table(
        range_totals.withColumn("offset", _exclusive_running_size("source", "step")),
        targets,
        ["source"],
    )
    budgets = range_offsets.select(
        "range",
        "offset",
        "source_size",
        "target",
        F.round("target").cast("long").alias("budget"),
    )

    # The join key is also the window partition key, so the rows are shuffled only once.
    budgeted_rows = rows.join(budgets.hint("merge"), "range", "left")
    budgeted_rows = budgeted_rows.withColumn(
        "before", F.col("offset") + _exclusive_running_size("range", "key")
    )
    full_epochs = F.expr("budget div greatest(source_size, 1)")
    remainder = F.expr("budget % greatest(source_size, 1)")
    partial_epoch_words = F.least(
        F.greatest(remainder - F.col("before"), F.lit(0)), F.col("size")
    )
    return unpack_rows(
        budgeted_rows,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=full_epochs * F.col("size") + partial_epoch_words,
    )


def apply_mix_plan(plan: DataFrame, text_column: str = "text") -> DataFrame:
    """Expand the output of ``plan_mix`` into one row per sampled document and zero-based ``epoch``.

    The document that exhausts a source's budget is truncated after its last sampled word. Documents with no words are
    dropped.
    """
    sampled = pack_rows(
        plan.filter(F.col("taken") > 0), size=F.col("size"), taken=F.col("taken")
    )
    sampled = sampled.withColumn(
        "epoch", F.explode(F.expr("sequence(0, (taken - 1) div size)"))
    )
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    text = F.col(ROW_COLUMN)[text_column]
    prefix_pattern = F.concat(
        F.lit(f"^(?:{WHITESPACE_PATTERN}*+{NON_WHITESPACE_PATTERN}++){{"),
        remaining_words,
        F.lit("}+"),
    )
    truncated_text = F.when(
        remaining_words < F.col("size"), F.regexp_substr(text, prefix_pattern)
    ).otherwise(text)
    return unpack_rows(
        sampled.withColumn(
            ROW_COLUMN, F.col(ROW_COLUMN).withField(f"`{text_column}`", truncated_text)
        ),
        epoch=F.col("epoch"),
    )
