"""Extract the main text of web pages by classifying their text blocks (after Kohlschütter et al., 2010).

A trained decision tree classifies each block using the word count and link density of the block, its neighbours and its
branch of the page, plus a few counts of enclosing tags. Parsing and per-block feature extraction run in Python.
Neighbour features, prediction and concatenation are Spark expressions over each page's array of blocks, so no shuffle
is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.llm.arrays import decode_utf8
from fundnav.llm.decision_tree import Tree, fit_tree, predict
from fundnav.llm.frames import named, pack_rows, unpack_rows, with_batch_results
from fundnav.llm.html_examples import MAIN_TEXT_MARKER, generate_labelled_pages
from fundnav.llm.html_layout import BLOCK_TYPE, BlockFeatures, extract_text_blocks

_BLOCK_SEPARATOR = "\n\n"


def _with_blocks(pages_df: DataFrame) -> DataFrame:
    """Replace the HTML in the ``blocks`` column with its parsed text blocks."""
    return with_batch_results(
        pages_df,
        "blocks",
        lambda html_batch: [
            [extract_text_blocks(html) for html in decode_utf8(html_batch).to_pylist()]
        ],
        f"blocks array<{BLOCK_TYPE}>",
    )


def _block_features(index: Column) -> dict[str, Column]:
    """Return the feature columns for the block at ``index``. Features of out-of-range neighbours default to 0."""
    current, previous, following = (
        F.get("blocks", index + offset)["measures"] for offset in (0, -1, 1)
    )
    features = {}
    for name in ("words", "link_density"):
        field_index = BlockFeatures._fields.index(name)
        features[f"previous_{name}"] = F.zeroifnull(previous[field_index])
        features[f"next_{name}"] = F.zeroifnull(following[field_index])
    return features | {
        name: current[field_index]
        for field_index, name in enumerate(BlockFeatures._fields)
    }


def load_bundled_examples(spark: SparkSession) -> DataFrame:
    """Return labelled (html, text) rows covering common layouts, with and without semantic tags and class/id names."""
    labelled_df = spark.createDataFrame(pa.table({"blocks": generate_labelled_pages()}))
    pages_df = _with_blocks(
        labelled_df.withColumn("html", F.replace("blocks", F.lit(MAIN_TEXT_MARKER)))
    )
    main_blocks = F.filter(
        F.col("blocks")["text"], lambda text: text.startswith(MAIN_TEXT_MARKER)
    )
    return pages_df.select(
        "html",
        F.replace(
            F.array_join(main_blocks, _BLOCK_SEPARATOR), F.lit(MAIN_TEXT_MARKER)
        ).alias("text"),
    )


def fit_block_classifier(
    examples_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 24,
    split_cost: float = 4,
) -> Tree:
    """Fit the decision tree on (html, text) rows, where ``text`` is the page's expected main text.

    The training set is a hash-based sample of at most ``max_blocks`` blocks.
    """
    pages_df = _with_blocks(
        examples_df.select(
            F.col("html").alias("blocks"),
            F.split("text", _BLOCK_SEPARATOR).alias("wanted"),
        )
    )

    def build_training_row(block: Column, index: Column) -> Column:
        is_main = F.coalesce(F.array_contains("wanted", block["text"]), F.lit(False))
        features = [
            column.alias(name) for name, column in _block_features(index).items()
        ]
        return F.struct(
            F.xxhash64(block, index).alias("draw"), is_main.alias("is_main"), *features
        )

    training_table = (
        pages_df.select(F.inline(F.transform("blocks", build_training_row)))
        .orderBy("draw")
        .limit(max_blocks)
        .toArrow()
    )
    features = {
        name: training_table[name].to_numpy().astype(float)
        for name in training_table.column_names[2:]
    }
    return fit_tree(
        features, training_table["is_main"].to_numpy(), max_depth, split_cost
    )


def extract_main_text(
    pages_df: DataFrame, classifier: Tree, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as main text, in document order and separated by blank lines.

    Character references are decoded, and whitespace within a block, including line breaks, is collapsed to one space.
    A null page, or one without main text, yields an empty string. Missing and unmatched end tags are tolerated. Pages
    of any length or nesting depth are parsed in full, in linear time. Rows are processed independently, including
    duplicates, and empty input returns no rows.
    """
    main_blocks = F.filter(
        "blocks", lambda _, index: predict(classifier, _block_features(index))
    )
    classified_df = _with_blocks(
        pack_rows(pages_df, blocks=named(html_column))
    ).withColumn("kept", main_blocks["text"])
    return unpack_rows(classified_df, text=F.array_join("kept", _BLOCK_SEPARATOR))
