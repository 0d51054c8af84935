"""Maximum inner product search: find the top-scoring candidate vectors for each query vector."""

from factorloom.operators.search.approximate import near_best_matches
from factorloom.operators.search.exact import best_matches

__all__ = ["best_matches", "near_best_matches"]
