"""Extract the main text of web pages by classifying each block with a decision tree.

As in Kohlschütter et al., "Boilerplate detection using shallow text features" (WSDM 2010), the
features include the word count and link density of a block and its two neighbours. These cannot
distinguish a long comment or notice from the article, so structural HTML features are used too.
The fitted tree is applied to each page's blocks as a Spark expression, which avoids a shuffle.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    split,
    when,
)

from planlake.llm.columns import text_or_empty
from planlake.llm.html_blocks import FEATURES, extract_text_blocks
from planlake.llm.starter_pages import starter_pages
from planlake.llm.workers import map_values
from planlake.session import materialize_with_metrics

TREE_DEPTH = 9
# Minimum information gain per split, to avoid overfitting to a few outlier blocks.
MIN_SPLIT_GAIN = 0.002

_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})
)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are booleans, where ``True`` means main text."""

    feature: str
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


def fit_block_tree(
    labelled_pages: DataFrame, max_depth: int = TREE_DEPTH
) -> Split | bool:
    """Train a block classifier on ``html`` and its expected ``main_text``, one block per line.

    Rows with a null ``main_text`` are ignored; an empty string labels every block as boilerplate.
    """
    blocks = labelled_pages.filter(col("main_text").isNotNull()).select(
        split("main_text", "\n").alias("wanted"),
        inline(_extract_blocks(labelled_pages.sparkSession, text_or_empty("html"))),
    )
    label = array_contains("wanted", col("text")).cast("double")
    training_data, (n_blocks,) = materialize_with_metrics(
        blocks.select(
            array_to_vector(col("features")).alias("features"), label.alias("label")
        ),
        count("*"),
    )
    if n_blocks == 0:
        raise ValueError("The labelled pages have no text to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=5, minInfoGain=MIN_SPLIT_GAIN, seed=1
    )
    return _convert_java_tree(classifier.fit(training_data)._call_java("rootNode"))


def with_main_text(
    pages: DataFrame,
    tree: Split | bool | None = None,
    html_column: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add each page's main text, without navigation, ads, comments, scripts or other boilerplate.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order. A feature value equal to a split threshold takes the left branch.
    If no ``tree`` is given, one is trained on :func:`starter_pages`.

    Null or empty pages, and pages with no article, produce an empty string. Long and malformed
    pages are parsed in full, and duplicate rows and blocks are preserved. An existing ``output``
    column is overwritten.
    """
    spark = pages.sparkSession
    if tree is None:
        tree = fit_block_tree(spark.createDataFrame(starter_pages()))
    blocks = _extract_blocks(spark, text_or_empty(html_column))
    content_blocks = F.filter(
        blocks, lambda block: _tree_to_column(tree, block["features"])
    )
    return pages.withColumn(output, array_join(content_blocks["text"], "\n"))


def _extract_blocks(spark: SparkSession, html: Column) -> Column:
    def parse_page(page: str) -> list[tuple[str, list[float]]]:
        return [
            (text, list(map(float, features)))
            for text, *features in extract_text_blocks(page)
        ]

    return map_values(spark, make_valid_utf8(html), parse_page, _BLOCKS_TYPE)


def _convert_java_tree(node) -> Split | bool:
    """Convert a fitted JVM tree to Python objects, since PySpark does not expose its nodes."""
    if node.numDescendants() == 0:
        return node.prediction() == 1
    feature = FEATURES[node.split().featureIndex()]
    threshold = node.split().threshold()
    return Split(
        feature,
        threshold,
        _convert_java_tree(node.leftChild()),
        _convert_java_tree(node.rightChild()),
    )


def _tree_to_column(tree: Split | bool, features: Column) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    is_left = features[FEATURES.index(tree.feature)] <= tree.threshold
    return when(is_left, _tree_to_column(tree.up_to, features)).otherwise(
        _tree_to_column(tree.above, features)
    )
