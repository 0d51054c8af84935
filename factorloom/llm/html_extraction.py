"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model scores each node on its subtree density, attribute tokens, depth and siblings. A pass over
the DOM then selects the most likely labelling under two constraints: no text is kept inside a
dropped element, and no element is kept without any of its text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.kernels.arrays import flatten_lists
from factorloom.llm.columns import apply_text_kernel
from factorloom.llm.kernels.boosted_trees import BoostedTrees
from factorloom.llm.kernels.main_text import labelled_nodes, main_texts
from factorloom.llm.kernels.page_layouts import lay_out_pages
from factorloom.workspace import checkpoint


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate training pages (html, text) in many layouts, to use alone or with labelled pages."""
    seeds = spark.range(seed * 2**32, seed * 2**32 + n_pages).toDF("seed")
    return seeds.mapInArrow(lay_out_pages, "html string, text string")


def fit_extractor(
    labelled: DataFrame, sample_nodes: int = 120_000, n_trees: int = 200, seed: int = 0
) -> BoostedTrees:
    """Train on pages (html, text), where `text` holds the page's main blocks, one per line.

    The model is fitted to at most `sample_nodes` DOM nodes, sampled uniformly by hash. Raises
    ValueError if there are no pages.
    """
    nodes = checkpoint(
        labelled.select("html", "text")
        .mapInArrow(labelled_nodes, "features array<float>, label boolean")
        .withColumn(
            "draw", F.pmod(F.xxhash64("features", "label", F.lit(seed)), F.lit(2**52))
        )
    )
    if not (n_nodes := nodes.count()):
        raise ValueError("There are no pages to learn from")
    sampled_df = nodes.filter(F.col("draw") / 2**52 < sample_nodes / n_nodes)
    sample = sampled_df.orderBy("draw").limit(sample_nodes).toArrow()
    features = np.ascontiguousarray(
        flatten_lists(sample["features"]).reshape(len(sample), -1).T
    )
    return BoostedTrees(
        features, sample["label"].to_numpy(), n_trees, depth=5, seed=seed
    )


def extract_main_text(html: Column | str, model: BoostedTrees) -> Column:
    """Extract a page's main text without boilerplate or markup, one block per line in page order.

    Character references are decoded, whitespace within a block is collapsed, and `<br>` ends a
    block. Malformed or truncated markup is parsed best-effort, at any nesting depth. A page that is
    null or has no main text yields an empty string. A node with probability 0.5 is dropped.
    """
    return apply_text_kernel(partial(main_texts, model), "text string", text=html)[
        "text"
    ]
