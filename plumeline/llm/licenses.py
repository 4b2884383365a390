"""Detect licence notices in documents using a positional index of their rarest words.

A template is the standard wording of a notice, with its key phrases in brackets. The first pass
computes the document frequency of each template word. Each template is then indexed by its two
keywords with the highest inverse document frequency (IDF), along with their positions. The second
pass looks up a document's words and, where both postings of a template give the same start, checks
that all its key phrases are at the expected positions. The remaining words only affect the score.

Only DataFrame functions are used, and documents are never shuffled. Words are runs of ASCII
letters, digits and any non-ASCII characters, compared in lower case.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import with_struct_fields

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MATCHES_SCHEMA = (
    "array<struct<start: long, template: int, label: string, score: double>>"
)


@dataclass(frozen=True)
class LicenseTemplate:
    """The wording of a licence notice, with at least one key phrase in square brackets."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, int, bool]]:
        """Return each word, its offset from the first keyword, and whether it is a keyword."""
        tokens = [
            (word, segment_index % 2 == 1)
            for segment_index, segment in enumerate(
                re.split(r"[\[\]]", self.wording.lower())
            )
            for word in re.findall(WORD, segment)
        ]
        key_positions = [
            position for position, (_, is_key) in enumerate(tokens) if is_key
        ]
        if not key_positions:
            raise ValueError(f"the template {self.wording!r} has no key phrase")
        return [
            (word, position - key_positions[0], is_key)
            for position, (word, is_key) in enumerate(tokens)
        ]


# The standard notices of common licences.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "agpl",
        "under the terms of the [GNU Affero General Public License] as published by",
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2", "Licensed under the [Apache License, Version 2].0"),
    LicenseTemplate("apache-2", "[SPDX-License-Identifier: Apache-2].0"),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "[SPDX-License-Identifier: BSD]"),
    LicenseTemplate("cc-by", "Licensed under [CC BY 4].0"),
    LicenseTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4].0 International License",
    ),
    LicenseTemplate(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"
    ),
    LicenseTemplate("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    LicenseTemplate("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    LicenseTemplate(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"
    ),
    LicenseTemplate("cc0", "[CC0 1].0 Universal"),
    LicenseTemplate("epl", "under the terms of the [Eclipse Public License]"),
    LicenseTemplate("gpl", "licensed under the [GNU General Public License]"),
    LicenseTemplate("gpl", "[SPDX-License-Identifier: GPL]"),
    LicenseTemplate(
        "gpl-2", "licensed under the [GNU General Public License, version 2]"
    ),
    LicenseTemplate(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; "
        "either [version 2] of the License",
    ),
    LicenseTemplate(
        "gpl-3", "licensed under the [GNU General Public License, version 3]"
    ),
    LicenseTemplate(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, "
        "either [version 3] of the License",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify, and/or distribute] this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the [GNU Lesser General Public License] as published by",
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] "
        "of this software and associated documentation files",
    ),
    LicenseTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the [Mozilla Public License], v. [2].0"
    ),
    LicenseTemplate(
        "unlicense", "free and [unencumbered software] released into the public domain"
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES
) -> DataFrame:
    """Add `n_words`, `matches`, their sorted distinct `labels` and the best `score` to each row.

    Each match has the `start` of its first key phrase (a zero-based word position), its `template`
    index and `label`, and a `score`: the IDF-weighted fraction of template words found at their
    expected positions. Matches may overlap and are sorted by start. Texts with no matches,
    including null or empty ones, get empty arrays and a score of 0.
    """
    words = _tokenize(F.col("text"))
    vocabulary = sorted(
        {word for template in templates for word, _, _ in template.words()}
    )
    idf = _compute_idf(docs.select(words.alias("words")), vocabulary)

    def build_summary(words: Column) -> Column:
        return _let(
            _find_matches(words, templates, idf),
            lambda matches: F.struct(
                F.size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                F.sort_array(F.array_distinct(matches["label"])).alias("labels"),
                F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
            ),
        )

    return with_struct_fields(
        docs, _let(words, build_summary), ["n_words", "matches", "labels", "score"]
    )


def _tokenize(text: Column) -> Column:
    # The Kelvin sign is the only non-ASCII character that lowercases to an ASCII word.
    text = F.replace(
        F.coalesce(text, F.lit("")), F.lit("\N{KELVIN SIGN}"), F.lit("\ufffd")
    )
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    matched_words = F.array_intersect(
        "words", _nested_literal(vocabulary, "array<string>")
    )
    # Add an empty-string sentinel to every document so that its count is the document total.
    occurrences = docs.select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    num_docs = counts.get("", 0)
    return {
        word: 1 + math.log((1 + num_docs) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _find_matches(
    words: Column, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    """Return the verified template matches in `words`.

    Candidates are encoded as the integer `start * len(templates) + template_id`, so that they can
    be intersected by hashing. A posting is that value for a word at position 0.
    """
    num_templates = max(len(templates), 1)
    indexes = defaultdict(list), defaultdict(list)
    for template_id, template in enumerate(templates):
        keywords = [
            (-idf[word], word, offset)
            for word, offset, is_key in template.words()
            if is_key
        ]
        for index, (_, word, offset) in zip(indexes, cycle(sorted(keywords))):
            index[word].append(template_id - offset * num_templates)

    def find_candidates(index: Mapping[str, list[int]]) -> Column:
        postings = _nested_literal(index, "map<string, array<long>>")

        def lookup_postings(word: Column, position: Column) -> Column:
            shift = position.cast("long") * num_templates
            shifted = F.transform(postings[word], lambda posting: posting + shift)
            return F.when(word.isin(list(index)), shifted)

        return F.flatten(F.array_compact(F.transform(words, lookup_postings)))

    template_lookup = _nested_literal(
        [
            {
                "label": template.label,
                "words": [
                    {"word": word, "place": offset, "is_key": is_key, "idf": idf[word]}
                    for word, offset, is_key in template.words()
                ],
            }
            for template in templates
        ],
        """array<struct<label: string,
            words: array<struct<word: string, place: int, is_key: boolean, idf: double>>>>""",
    )

    def verify_candidate(candidate: Column) -> Column:
        template_id = F.pmod(candidate, F.lit(num_templates)).cast("int")
        start = F.floor(candidate / num_templates)
        expected = template_lookup[template_id]["words"]

        def word_matches(entry: Column) -> Column:
            return F.get(words, (start + entry["place"]).cast("int")).eqNullSafe(
                entry["word"]
            )

        def sum_idf(entries: Column) -> Column:
            return F.aggregate(
                entries["idf"], F.lit(0.0), lambda acc, value: acc + value
            )

        match = F.struct(
            start.alias("start"),
            template_id.alias("template"),
            template_lookup[template_id]["label"].alias("label"),
            (sum_idf(F.filter(expected, word_matches)) / sum_idf(expected)).alias(
                "score"
            ),
        )
        return F.when(
            F.forall(expected, lambda entry: ~entry["is_key"] | word_matches(entry)),
            match,
        )

    candidates = F.array_intersect(*map(find_candidates, indexes))
    matches = F.sort_array(F.array_compact(F.transform(candidates, verify_candidate)))
    has_rare_word = F.arrays_overlap(
        words, _nested_literal(list(indexes[0]), "array<string>")
    )
    return F.when(has_rare_word, matches).otherwise(F.array().cast(MATCHES_SCHEMA))


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
