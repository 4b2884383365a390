"""Learn additional insult words and stems from labelled documents.

A term is a word, or a stem followed by `*`. Spark computes each term's document frequency in the
toxic and clean examples. Terms associated with toxicity are selected only if they cover toxic
examples that earlier terms don't, which filters out words that merely co-occur with insults.
"""

from collections.abc import Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, map_texts
from plumeline.llm.ragged import lengths_to_offsets, offsets_to_row_indices
from plumeline.llm.words import Words, distinct

STEM_LENGTHS = (4, 5, 6, 7)

# Minimum ratio of a candidate's relative document frequency in toxic versus clean examples.
MIN_LIFT = 3
# Number of distinct insults needed to fully cover a toxic example.
COVERAGE_THRESHOLD = 3
# Minimum marginal gain for a term: added coverage of toxic examples minus hits in clean examples.
MIN_GAIN = 4

# Leetspeak digit substitutions, and the code point offset from ASCII to the full-width forms.
LEET_SUBSTITUTIONS = {
    "a": "4",
    "e": "3",
    "i": "1",
    "l": "1",
    "o": "0",
    "s": "5",
    "t": "7",
}
FULL_WIDTH_OFFSET = 0xFEE0


def tokenize_clauses(texts: pa.Array) -> Words:
    """Tokenize texts into lower-case words and clause punctuation. Newlines become full stops.

    Invisible characters, such as a soft hyphen or a zero-width space, don't split a word.
    """

    def normalise(words: pa.Array) -> pa.Array:
        words = pc.replace_substring_regex(pc.utf8_lower(words), r"\p{Cf}", "")
        words = pc.replace_substring_regex(words, "n['’]t", " not")
        return pc.replace_substring_regex(words, r"([.!?;,:])|[^\pL\pM\pN]", r" \1 ")

    return Words.of(pc.replace_substring(texts, "\n", " . ")).rewritten(normalise)


def obfuscation_pattern(words: Sequence[str]) -> str:
    """Build a regex for `words` that allows leetspeak, full-width forms and repeated letters.

    Repetition only counts from three letters up, because doubling can form another word: 'looser'.
    """

    def build_run_pattern(letter: str, length: int) -> str:
        full_width = chr(ord(letter) + FULL_WIDTH_OFFSET) if letter.isascii() else ""
        char_class = f"[{letter}{LEET_SUBSTITUTIONS.get(letter, '')}{full_width}]"
        return f"(?:{char_class}{{{length}}}|{char_class}{{3,}})"

    def build_word_pattern(word: str) -> str:
        return "".join(
            build_run_pattern(letter, len(list(run))) for letter, run in groupby(word)
        )

    return f"^(?:{'|'.join(map(build_word_pattern, words))})$"


def words_and_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words plus one array of stems per stem length, null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    return [vocabulary] + [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_replace_slice(vocabulary, length, 2**31 - 1, "*"),
            None,
        )
        for length in STEM_LENGTHS
    ]


def learn_insults(
    examples: DataFrame, known: Sequence[str], max_candidates: int
) -> list[str]:
    """Select terms to add to the `known` insults from the top `max_candidates` by toxicity."""
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return []
    toxic_rate = F.col("toxic") / label_counts[1]
    clean_rate = (F.col("clean") + 0.5) / label_counts[0]
    candidates_df = (
        map_texts(examples, _count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") > 1) & (toxic_rate >= MIN_LIFT * clean_rate))
        .orderBy(
            F.desc(toxic_rate * F.log(toxic_rate / clean_rate)),
            F.desc(F.length("term")),
            "term",
        )
    )
    terms = candidates_df.limit(max_candidates).toArrow()["term"].combine_chunks()
    if not len(terms):
        return []
    count_hits = partial(_count_hits, terms, pa.array(known, pa.string()))
    hits_df = map_texts(examples, count_hits, "label int, known long, terms array<int>")
    return _greedy_set_cover(hits_df.toArrow(), terms)


def _distinct_text_word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word id) pairs, ordered by text index."""
    return np.divmod(
        distinct(offsets_to_row_indices(words.offsets) << 32 | words.ids), 1 << 32
    )


def _count_terms(examples: pa.RecordBatch) -> Columns:
    words = tokenize_clauses(examples["text"])
    text_indices, word_ids = _distinct_text_word_pairs(words)
    encoded = pa.concat_arrays(words_and_stems(words.vocabulary)).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)[:, word_ids]
    )
    text_indices, term_ids = np.divmod(
        distinct((text_indices << 32 | term_ids)[term_ids >= 0]), 1 << 32
    )
    labels = examples["label"].to_numpy()[text_indices]
    return {"term": encoded.dictionary} | {
        name: np.bincount(term_ids[labels == label], minlength=len(encoded.dictionary))
        for name, label in (("toxic", 1), ("clean", 0))
    }


def _count_hits(terms: pa.Array, known: pa.Array, examples: pa.RecordBatch) -> Columns:
    """Count each example's known insults and list the candidate terms its other words match."""
    words = tokenize_clauses(examples["text"])
    text_indices, word_ids = _distinct_text_word_pairs(words)
    is_known = pc.is_in(words.vocabulary, known).to_numpy(zero_copy_only=False)[
        word_ids
    ]
    term_ids_by_form = [
        pc.index_in(form, terms).fill_null(-1)
        for form in words_and_stems(words.vocabulary)
    ]
    matches = np.column_stack(term_ids_by_form)[word_ids]
    matches[is_known] = -1
    match_counts = np.bincount(
        text_indices[np.nonzero(matches >= 0)[0]], minlength=len(examples)
    )
    return {
        "label": examples["label"],
        "known": np.bincount(text_indices[is_known], minlength=len(examples)),
        "terms": pa.ListArray.from_arrays(
            lengths_to_offsets(match_counts), matches[matches >= 0]
        ),
    }


def _greedy_set_cover(examples: pa.Table, candidates: pa.Array) -> list[str]:
    """Repeatedly select the highest-gain candidate (first on ties) until none reaches `MIN_GAIN`."""
    matches = examples["terms"].combine_chunks()
    pairs = (
        matches.value_parent_indices().to_numpy() << 32 | matches.flatten().to_numpy()
    )
    pairs, hits = np.unique(pairs, return_counts=True)
    text_indices, term_ids = np.divmod(pairs, 1 << 32)
    is_toxic = examples["label"].to_numpy() == 1
    coverage_needed = np.maximum(
        COVERAGE_THRESHOLD - examples["known"].to_numpy() * is_toxic, 0
    )

    selected = []
    while len(term_ids):
        pair_gains = np.minimum(hits, coverage_needed[text_indices]) * np.where(
            is_toxic[text_indices], 1, -1
        )
        gains = np.bincount(term_ids, pair_gains, len(candidates))
        best_id = gains.argmax()
        if gains[best_id] < MIN_GAIN:
            break
        selected.append(candidates[best_id].as_py())
        is_covered = (term_ids == best_id) & is_toxic[text_indices]
        coverage_needed[text_indices[is_covered]] -= pair_gains[is_covered]
        # Prune candidates: gains never increase, and words matching a selected stem add no coverage.
        is_subsumed = pc.match_like(candidates, selected[-1].replace("*", "%"))
        is_eligible = (~np.asarray(is_subsumed) & (gains >= MIN_GAIN))[term_ids]
        text_indices = text_indices[is_eligible]
        term_ids = term_ids[is_eligible]
        hits = hits[is_eligible]
    return selected
