"""Main text extraction for web pages, using a decision tree over their flattened text blocks."""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.llm.columns import text_or_empty, with_fields
from tillwater.llm.decision_tree import Tree, fit_tree, predict
from tillwater.llm.html_blocks import FEATURES, page_blocks
from tillwater.llm.tasks import lengths_to_offsets, apply_batch_udf, ship_package


def extract_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return each ``html`` block's ``features`` and whether it is a line of ``main_text``."""
    ship_package(pages.sparkSession)
    block_type = pa.struct({"features": pa.list_(pa.float64()), "is_main": pa.bool_()})

    def label_page(html: str, main_text: str) -> list[tuple]:
        main_lines = set(main_text.split("\n"))
        blocks = zip(*page_blocks(html), strict=True)
        return [
            (list(map(float, features)), text in main_lines)
            for text, features in blocks
        ]

    def label_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [label_page(*page) for page in batch.to_pylist()], pa.list_(block_type)
        )

    page = F.array(text_or_empty("html"), text_or_empty("main_text"))
    sql_type = "array<struct<features: array<double>, is_main: boolean>>"
    return pages.select(F.inline(apply_batch_udf(label_batch, page, sql_type)))


def fit_block_tree(
    pages: DataFrame, max_blocks: int = 100_000, max_depth: int = 8, min_leaf: int = 8
) -> Tree:
    """Train a decision tree on ``pages`` (html, main_text) to identify main text blocks.

    At most ``max_blocks`` blocks are sampled. With no training data, the tree keeps every block.
    """
    blocks = extract_labelled_blocks(pages)
    sample = (
        blocks.orderBy(F.xxhash64("features", "is_main")).limit(max_blocks).toArrow()
    )
    features = np.array(sample["features"].to_pylist(), float).reshape(
        -1, len(FEATURES)
    )
    return fit_tree(
        features, np.array(sample["is_main"].to_pylist(), bool), max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add ``text`` (the blocks of the full ``html`` that ``tree`` keeps) and its ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. No shuffle is required.

    Null or empty pages, and pages with no main text, yield an empty string. Pages are processed
    independently, so duplicate rows are preserved and empty input gives empty output. Other columns
    are preserved, including nulls, unless an output column has the same name.
    """
    ship_package(pages.sparkSession)

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(extract_main_text_batch(batch.to_pylist(), tree), pa.string())

    text = apply_batch_udf(extract, text_or_empty("html"), "string")
    extracted = with_fields(pages, F.struct(text.alias("text")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text_batch(pages: list[str], tree: Tree) -> list[str]:
    """Return the main text of each page, classifying all blocks in a single batch."""
    texts, features = zip(*map(page_blocks, pages), strict=True)
    matrix = np.array(list(chain(*features)), float).reshape(-1, len(FEATURES))
    predictions = np.split(
        predict(tree, matrix), lengths_to_offsets(list(map(len, texts)))[1:-1]
    )
    return ["\n".join(compress(*page)) for page in zip(texts, predictions, strict=True)]
