"""Detection of licence notices and SPDX tags in texts using a single Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from aerolag.llm.arrays import from_binary
from aerolag.llm.batches import ColumnBatch, add_batch_columns
from aerolag.llm.license_expressions import (
    PERMISSIVENESS_SCORES,
    UNKNOWN_PERMISSIVENESS,
    LicenseTerms,
    evaluate_expression,
    get_permissiveness,
)
from aerolag.llm.words import ALPHANUMERIC, split_words

# Maps phrases from common licence notices to their licence labels.
LICENSE_NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache license version 2": "apache-2",
    "cc by 4": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the mit license": "mit",
    "unencumbered software released into the public domain": "unlicense",
}
SPDX_TAG = "spdx license identifier"

_TAG_SEPARATOR_PATTERN = re.compile(r"[ \t]*:")
_LICENSE_SCAN_SCHEMA = """n_words long, findings array<struct<word long, phrase string, labels array<string>, freedom double>>,
             licenses array<string>, freedom double"""


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    notices: Mapping[str, str] = LICENSE_NOTICES,
    policy: Mapping[str, float] = PERMISSIVENESS_SCORES,
) -> DataFrame:
    """Add columns describing the licences detected in each text, in one pass without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase matches wherever
    its words appear consecutively, regardless of separators. The expression after ``SPDX-License-Identifier:`` is
    parsed and evaluated; tags that name no licence are ignored.

    - ``n_words``: the word count.
    - ``findings``: all matches in text order, with start ``word`` (0-based), ``phrase``, ``labels`` and ``freedom``.
    - ``licenses``: the distinct labels, sorted.
    - ``freedom``: the minimum permissiveness of the findings under ``policy``, since all of them may apply. Defaults
      to 0.5 when there are no findings, including for null and empty texts.

    Rows are processed independently, so duplicate rows get identical results. A 20 MB text needs about 250 MB of
    memory.
    """
    phrases = (
        split_words(pa.array(list(notices), pa.string()), ALPHANUMERIC, lower=True)
        .joined()
        .to_pylist()
    )
    if b"" in phrases:
        raise ValueError("Every notice needs at least one word")
    terms_by_phrase = {
        phrase.decode(): LicenseTerms(
            frozenset([label]), get_permissiveness(label, policy)
        )
        for phrase, label in zip(phrases, notices.values())
    }
    return add_batch_columns(
        docs,
        [text],
        _LICENSE_SCAN_SCHEMA,
        lambda: partial(
            _scan_batch,
            _automaton([*terms_by_phrase, SPDX_TAG]),
            terms_by_phrase,
            policy,
        ),
    )


def _automaton(phrases: Iterable[str]) -> ahocorasick.Automaton:
    """Build a whole-word matcher for bytes decoded as Latin-1, with one space before and after each word."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    return automaton


def _scan_batch(
    automaton: ahocorasick.Automaton,
    notices: Mapping[str, LicenseTerms],
    policy: Mapping[str, float],
    texts: pa.Array,
) -> ColumnBatch:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    text_offsets = from_binary(texts).offsets
    findings = [[] for _ in range(len(texts))]
    for row, joined in enumerate(words.joined().to_pylist()):
        padded_text = f" {joined.decode('latin-1')} "
        source_text = None
        words_seen = 0
        prev_end = 0
        for end, phrase in automaton.iter(padded_text):
            words_seen = words_seen + padded_text.count(" ", prev_end, end)
            prev_end = end
            terms = notices.get(phrase)
            if phrase == SPDX_TAG:
                source_text = source_text or words.data[
                    text_offsets[row] : text_offsets[row + 1]
                ].tobytes().decode("latin-1")
                colon_match = _TAG_SEPARATOR_PATTERN.match(
                    source_text,
                    words.ends[words.offsets[row] + words_seen - 1] - text_offsets[row],
                )
                terms = colon_match and evaluate_expression(
                    source_text, policy, colon_match.end()
                )
            if terms:
                start_word = words_seen - phrase.count(" ") - 1
                findings[row].append(
                    (start_word, phrase, sorted(terms.labels), terms.freedom)
                )
    return {
        "n_words": words.counts,
        "findings": [sorted(matches) for matches in findings],
        "licenses": [
            sorted({label for _, _, labels, _ in matches for label in labels})
            for matches in findings
        ],
        "freedom": [
            min((score for *_, score in matches), default=UNKNOWN_PERMISSIVENESS)
            for matches in findings
        ],
    }
