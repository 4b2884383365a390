"""Score documents for toxicity, clause by clause, with a weighted finite-state grammar.

`abuse_grammar` assigns each clause a weight, and a logistic regression maps a document's clause
weights to its score. The default `ToxicityModel()` needs no training. Labelled documents can be
used to learn additional insults and fit the coefficients. Scoring is a single pass over the texts,
with no shuffle.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.abuse_grammar import (
    INSULT_WEIGHTS,
    WORD_CLASSES,
    Symbol,
    abuse_grammar,
)
from plumeline.llm.abuse_lexicon import (
    tokenize_clauses,
    obfuscation_pattern,
    learn_insults,
    words_and_stems,
)
from plumeline.llm.batches import Columns, with_computed_columns
from plumeline.llm.examples import labelled_examples
from plumeline.llm.transducers import Transducer
from plumeline.llm.words import distinct

CLAUSE_SCHEMA = "n_words long, n_clauses long, total_weight double, worst_weight double, worst_clause string"

# A clause with none of these symbols can't match the grammar, so it is skipped.
TRIGGERS = (*INSULT_WEIGHTS, Symbol.HARM)

# Regularisation strength towards the default coefficients, as an equivalent number of examples.
PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Insults that extend the built-in lexicon, and the regression coefficients for `_features`."""

    insults: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = (-4.0, 1.0, 0.5, 2.5)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_candidates: int = 10_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents labelled in `labels` (`doc_id`, `label`).

    Returns the default model unless both classes are present.
    """
    examples = labelled_examples(docs, labels, max_examples)
    known_insults = [
        word for symbol in INSULT_WEIGHTS for word in WORD_CLASSES[symbol].split()
    ]
    model = ToxicityModel(tuple(learn_insults(examples, known_insults, max_candidates)))
    scored = (
        score_toxicity(examples, model)
        .drop("text", "worst_clause")
        .toArrow()
        .sort_by("draw")
    )
    targets = scored["label"].to_numpy()
    if len(set(targets)) < 2:
        return model
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            _features(scored), targets, model.coefficients
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, along with the clause statistics behind it.

    `n_clauses` and `total_weight` aggregate the clauses that match the grammar. `worst_clause` is
    the first clause with the highest weight, in tokenized form, or null if none matches. All texts
    without a match, including null and empty ones, get the same low score.
    """
    score_batch = partial(_score, abuse_grammar(), model)
    return with_computed_columns(
        docs, "text", score_batch, f"{CLAUSE_SCHEMA}, score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(F.col("score") < threshold).select("row.*")


def _score(grammar: Transducer, model: ToxicityModel, texts: pa.Array) -> Columns:
    words = tokenize_clauses(texts)
    symbols = _classify_words(words.vocabulary, model)[words.ids]
    # Count consecutive repeats of a word only once.
    repeat_indices = 1 + np.flatnonzero(words.ids[1:] == words.ids[:-1])
    symbols[np.setdiff1d(repeat_indices, words.offsets)] = Symbol.FILLER
    boundaries = distinct(
        np.concatenate([words.offsets, np.flatnonzero(symbols == Symbol.STOP) + 1])
    )
    trigger_indices = np.flatnonzero(np.isin(symbols, TRIGGERS))
    clauses = distinct(np.searchsorted(boundaries, trigger_indices, "right") - 1)
    rows = np.searchsorted(words.offsets, boundaries[clauses], "right") - 1

    match_counts = np.zeros(len(texts), np.int64)
    worst_spans = {}
    total_weights, worst_weights = np.zeros((2, len(texts)))
    for row, span in zip(
        rows.tolist(), map(slice, boundaries[clauses], boundaries[clauses + 1])
    ):
        weight = grammar.best_weight([*symbols[span].tolist(), Symbol.STOP])
        match_counts[row] += weight > 0
        total_weights[row] += weight
        if weight > worst_weights[row]:
            worst_weights[row], worst_spans[row] = weight, span

    worst_clauses = [None] * len(texts)
    for row, span in worst_spans.items():
        worst_clauses[row] = " ".join(
            words.vocabulary.take(words.ids[span]).to_pylist()
        )
    stats = {
        "n_words": words.counts,
        "n_clauses": match_counts,
        "total_weight": total_weights,
        "worst_weight": worst_weights,
        "worst_clause": worst_clauses,
    }
    return stats | {
        "score": _logistic((_features(stats) * model.coefficients).sum(axis=1))
    }


def _classify_words(vocabulary: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Map words to symbols. Built-in words and obfuscated triggers override learned insults."""

    def is_in(values: pa.Array, terms: list[str]) -> np.ndarray:
        return pc.is_in(values, pa.array(terms, values.type)).to_numpy(
            zero_copy_only=False
        )

    symbols = np.full(len(vocabulary), Symbol.WORD, np.int8)
    for form in words_and_stems(vocabulary):
        symbols[is_in(form, model.insults)] = Symbol.INSULT
    for symbol in TRIGGERS:
        is_obfuscated = pc.match_substring_regex(
            vocabulary, obfuscation_pattern(WORD_CLASSES[symbol].split())
        )
        symbols[is_obfuscated.to_numpy(zero_copy_only=False)] = symbol
    for symbol, class_words in WORD_CLASSES.items():
        symbols[is_in(vocabulary, class_words.split())] = symbol
    return symbols


def _features(stats: Columns | pa.Table) -> np.ndarray:
    """Build the features: intercept, log abuse weight, log weight per 100 words, and severity.

    Severity is 0 for a standalone insult, so training on examples without targeted insults or
    threats leaves its coefficient unchanged.
    """
    word_counts, total_weights, worst_weights = (
        np.asarray(stats[name]) for name in ("n_words", "total_weight", "worst_weight")
    )
    log_total = np.log1p(total_weights)
    log_density = np.log1p(100 * total_weights / np.maximum(word_counts, 50))
    severity = np.clip(worst_weights - max(INSULT_WEIGHTS.values()), 0, 3)
    return np.column_stack(
        [np.ones(len(word_counts)), log_total, log_density, severity]
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: tuple
) -> tuple[float, ...]:
    """Fit ridge logistic regression towards `prior`, with steps that can't overshoot (Böhning, 1992)."""
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + PRIOR_STRENGTH * np.eye(len(prior))
    )
    coefficients = np.array(prior)
    step = np.ones(len(prior))
    while np.abs(step).max() > 1e-4:
        residuals = targets - _logistic(features @ coefficients)
        step = inv_hessian_bound @ (
            features.T @ residuals - PRIOR_STRENGTH * (coefficients - prior)
        )
        coefficients += step
    return tuple(coefficients.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
