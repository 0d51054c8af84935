"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword, and one binary classifier per bit is applied to a text's byte n-grams.
Decoding picks the codeword with the lowest loss, which tolerates a few bit errors. Each bit's loss
is weighted by its accuracy for that language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.columns import apply_text_kernel
from factorloom.llm.kernels.output_codes import LanguageClassifier

MAX_LANGUAGES = 128

# Train on a mix of snippet lengths to calibrate confidence for both short and long texts.
_SNIPPET_CHARS = (8, 16, 16, 32, 32, 64, 128, 256) * 3


def fit_language_classifier(
    documents: DataFrame, per_language: int = 1000, seed: int = 0
) -> LanguageClassifier:
    """Fit a classifier on the (doc_id, text, lang) rows that have a label and contain a letter.

    The training sample has at most `per_language` times the number of languages rows, balanced
    across languages. Each row yields up to 24 snippets of at most 256 characters from anywhere in
    its text. Sampling is deterministic in `doc_id` and `seed`. If no row qualifies, the model has
    no languages.
    """
    labelled = documents.select("doc_id", "text", "lang").filter(F.isnotnull("lang"))
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")

    uniform_hash = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) / 2**52
    snippets = (
        labelled.join(
            F.broadcast(documents.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .withColumn("turn", uniform_hash * F.col("count"))
        .filter((F.col("turn") < per_language) & F.col("text").rlike(r"\p{L}"))
        .select("turn", "lang", _sample_snippets(seed).alias("snippets"))
        .orderBy("turn", "lang", "snippets")
        .limit(per_language * len(lang_counts))
        .select("lang", F.explode("snippets").alias("text"))
        .toArrow()
    )
    languages, labels = np.unique(snippets["lang"].to_numpy(), return_inverse=True)
    model = LanguageClassifier(languages.tolist())
    if len(languages) > 1:
        model.learn(snippets["text"].combine_chunks(), labels, seed)
    return model


def predict_language(
    text: Column | str, model: LanguageClassifier, min_margin: float = 0.2
) -> Column:
    """Return a struct of `lang_pred`, `score` and `ambiguous`, predicted from the full text alone.

    `score` is the probability of the predicted language; ties are broken alphabetically. A text is
    ambiguous if the margin over the runner-up is below `min_margin`. A text that is null or has no
    letters is labelled 'und' with score 0 and marked ambiguous. A model with no languages labels
    all other texts 'und' as well, but does not mark them ambiguous.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    return apply_text_kernel(partial(model.identify, min_margin), schema, text=text)


def _sample_snippets(seed: int) -> Column:
    """Sample substrings of `text` that contain a letter.

    One snippet starts at the first letter, so the result is never empty.
    """

    def sample_snippet(n_chars: Column, index: Column) -> Column:
        n_starts = F.greatest(F.length("text") - n_chars, F.lit(0)) + 1
        start = (
            F.pmod(F.xxhash64("doc_id", index, F.lit(seed)), n_starts).cast("int") + 1
        )
        return F.substring("text", start, n_chars)

    first_snippet = F.substring(
        "text", F.regexp_instr("text", F.lit(r"\p{L}")), _SNIPPET_CHARS[0]
    )
    sampled = F.transform(F.lit(list(_SNIPPET_CHARS[1:])), sample_snippet)
    return F.array_prepend(
        F.filter(sampled, lambda snippet: snippet.rlike(r"\p{L}")), first_snippet
    )
