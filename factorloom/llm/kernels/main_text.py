"""Main text extraction: label DOM nodes for training and select content nodes at inference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from factorloom.kernels.arrays import from_matrix
from factorloom.llm.kernels.boosted_trees import BoostedTrees
from factorloom.llm.kernels.dom import Forest
from factorloom.llm.kernels.dom_features import extract_node_features
from factorloom.llm.kernels.words import slice_batches

_SLICE_BYTES = 2**19


def labelled_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield node features, with label 1 if the subtree contains a line of the page's `text`."""
    for batch in slice_batches(batches, "html", _SLICE_BYTES):
        forest = Forest(batch["html"].to_pylist())
        lines = [
            set((text or "").split("\n")) - {""} for text in batch["text"].to_pylist()
        ]
        is_main = [
            text in lines[page] for text, page in zip(forest.texts, forest.pages)
        ]
        yield pa.record_batch(
            {
                "features": from_matrix(extract_node_features(forest).T),
                "label": forest.below(is_main) > 0,
            }
        )


def main_texts(model: BoostedTrees, batch: pa.RecordBatch) -> pa.RecordBatch:
    forest = Forest(batch["text"].to_pylist())
    is_content = select_content_nodes(
        forest, model.margins(extract_node_features(forest))
    )
    blocks: list[list[str]] = [[] for _ in forest.roots]
    for node in np.flatnonzero(is_content & (forest.chars > 0)).tolist():
        blocks[forest.pages[node]].append(forest.texts[node])
    return pa.record_batch({"text": pa.array(map("\n".join, blocks), pa.string())})


def select_content_nodes(forest: Forest, margins: np.ndarray) -> np.ndarray:
    """Return the most likely node mask where an element is selected if and only if a child is.

    Scores are computed bottom-up as a node's own log-odds, plus its best child's score, plus the
    positive scores of its other children. Selecting a node also selects those children.
    """
    scores = margins.tolist()
    parents = forest.parents.tolist()
    best_children: dict[int, int] = {}
    for node, parent in reversed(list(enumerate(parents))):
        if node in best_children:
            scores[node] += min(scores[best_children[node]], 0)
        if parent != node:
            scores[parent] += max(scores[node], 0)
            if scores[node] >= scores[best_children.get(parent, node)]:
                best_children[parent] = node
    is_dropped = np.array(scores) <= 0
    is_dropped[list(best_children.values())] = False
    return forest.above(is_dropped) == 0
