"""Rule-based quality filtering: remove the lines that fail a rule, then reject documents that lost too much text."""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelkeel.llm.frames import map_texts
from modelkeel.llm.ragged import (
    Ragged,
    to_list_array,
    factorize_rows,
    lengths_to_offsets,
    row_sums,
)
from modelkeel.llm.words import WordNgrams, TokenizedTexts, byte_mask

# Characters that indicate markup rather than prose.
SYMBOLS = b"#*$%&|<>"

# Matches a sentence terminator, in scripts with or without spaces, or trailing punctuation that continues the line.
SENTENCE_END = r"""[.!?…؟।]["'”’“»)\]]*(\s|$)|[。！？]|[:;,]\s*$"""

# Matches a separator between menu or breadcrumb entries.
MENU_SEPARATOR = r"\||\s[>»›•·/]\s"

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "add to cart",
    "back to top",
    "click here",
    "contact us",
    "home",
    "learn more",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that mark a short line as site boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "uses cookies",
    "we use cookies",
)

_OUTPUT_SCHEMA = (
    "text string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, lost_share double, "
    "n_navigation_lines bigint, n_boilerplate_lines bigint, n_punctuation_lines bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the line-level and document-level quality filters.

    A line is *navigation* if it is one of ``navigation_labels``, or has three or more separated entries of at most
    ``max_entry_words`` words on average. It is *boilerplate* if it has at most ``max_notice_words`` words and contains
    one of ``boilerplate_phrases``, or is filler in which most words repeat the previous word. It fails on *punctuation*
    if it has no sentence terminator, if symbols exceed ``max_symbol_share`` of its characters, or if it has more than
    ``max_marks_per_word`` exclamation and question marks per word. Up to ``tolerated`` repeats, symbols or marks per
    line are always allowed.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    its words are covered by duplicate n-grams of ``repeat_width`` words. It is also rejected if the removed lines
    account for more than ``max_lost_share`` of its word characters.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_entry_words: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 20
    max_symbol_share: float = 0.1
    max_marks_per_word: float = 0.5
    tolerated: int = 3
    min_words: int = 10
    repeat_width: int = 5
    max_repeat_percent: int = 20
    max_lost_share: float = 0.3


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove failing lines from ``text``, and add the ``kept`` flag and quality metrics.

    The metrics describe the text before cleaning: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    that have a word and duplicate an earlier line), ``n_repeat_words``, ``base_failed``, ``lost_share`` and the number
    of lines removed per rule, attributed to the first rule that failed. Lines without words are always kept.

    Rows are evaluated independently, without a shuffle, so duplicate rows and null ids are returned like any other and
    empty input gives empty output. Null text is treated as empty and rejected. Other columns pass through unless an
    output column has the same name.
    """
    return map_texts(documents, partial(_evaluate_rules, rules), _OUTPUT_SCHEMA)


class _LineBatch:
    """The lines of a batch of texts, with the per-line counts used by the rules."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        self.texts = lines.flatten()
        self.offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
        self.words = TokenizedTexts(self.texts)
        self.n_words = self.words.codes.lengths
        n_spaces = self.words.data.lengths - row_sums(
            self.words.ends - self.words.starts, self.words.codes.offsets
        )
        self.word_chars = pc.utf8_length(self.texts).to_numpy() - n_spaces
        self.n_symbols = self.count(SYMBOLS)

    def count(self, characters: bytes) -> np.ndarray:
        data = self.words.data
        return data.where(byte_mask(data.values, characters)).lengths

    def match(self, pattern: str, among: np.ndarray) -> np.ndarray:
        is_match = np.zeros(len(among), bool)
        is_match[among] = pc.match_substring_regex(
            self.texts.filter(among), pattern
        ).to_numpy(zero_copy_only=False)
        return is_match

    def per_document(self, counts: np.ndarray) -> np.ndarray:
        return row_sums(counts, self.offsets)

    def joined(self, mask: np.ndarray) -> pa.Array:
        return pc.binary_join(
            to_list_array(
                lengths_to_offsets(mask)[self.offsets], self.texts.filter(mask)
            ),
            "\n",
        )


def _evaluate_rules(rules: QualityRules, texts: pa.Array) -> list:
    lines = _LineBatch(texts)
    removed = np.zeros(len(lines.texts), bool)
    n_removed = []
    for rule in (_is_navigation, _is_boilerplate, _is_badly_punctuated):
        failed = rule(lines, rules) & (lines.n_words > 0) & ~removed
        n_removed.append(lines.per_document(failed))
        removed |= failed

    line_metrics = [
        lines.n_words,
        lines.word_chars,
        lines.n_symbols,
        _is_duplicate_line(lines),
    ]
    n_words, word_chars, n_symbols, n_dup_lines = map(lines.per_document, line_metrics)
    n_repeat_words = _count_repeated_words(
        lines.words.codes.regroup(lines.offsets), rules.repeat_width
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = lines.per_document(lines.word_chars * removed) / np.maximum(
        word_chars, 1
    )
    kept = ~base_failed & (lost_share <= rules.max_lost_share)
    doc_metrics = [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words]
    return [
        lines.joined(~removed),
        *doc_metrics,
        base_failed,
        kept,
        lost_share,
        *n_removed,
    ]


def _is_navigation(lines: _LineBatch, rules: QualityRules) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines.texts, MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators >= 2) & (
        lines.n_words - n_separators <= rules.max_entry_words * (n_separators + 1)
    )
    label_pattern = rf"^\PL*{_phrases_pattern(rules.navigation_labels)}\PL*$"
    return is_menu | lines.match(
        label_pattern, among=lines.n_words <= rules.max_notice_words
    )


def _is_boilerplate(lines: _LineBatch, rules: QualityRules) -> np.ndarray:
    words = lines.words.codes
    repeats_previous = np.zeros(len(words.values) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.offsets] = False
    is_filler = row_sums(repeats_previous, words.offsets) > np.maximum(
        lines.n_words / 2, rules.tolerated
    )
    return is_filler | lines.match(
        _phrases_pattern(rules.boilerplate_phrases),
        among=lines.n_words <= rules.max_notice_words,
    )


def _is_badly_punctuated(lines: _LineBatch, rules: QualityRules) -> np.ndarray:
    return (
        ~lines.match(SENTENCE_END, among=lines.n_words > 0)
        | (
            lines.n_symbols
            > np.maximum(rules.max_symbol_share * lines.word_chars, rules.tolerated)
        )
        | (
            lines.count(b"!?")
            > np.maximum(rules.max_marks_per_word * lines.n_words, rules.tolerated)
        )
    )


def _phrases_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?i:{'|'.join(map(re.escape, phrases))})" if phrases else r"[^\s\S]"


def _is_duplicate_line(lines: _LineBatch) -> np.ndarray:
    codes = Ragged(lines.texts.dictionary_encode().indices.to_numpy(), lines.offsets)
    return pd.Index(factorize_rows([codes.rows, codes.values])).duplicated() & (
        lines.n_words > 0
    )


def _count_repeated_words(words: Ragged, width: int) -> np.ndarray:
    ngrams = WordNgrams(words, width)
    ngram_ids = factorize_rows([ngrams.starts.rows, *ngrams.columns(words.values)])
    duplicate_starts = ngrams.starts.values[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words.values), bool)
    for offset in range(width):
        covered[duplicate_starts + offset] = True
    return row_sums(covered, words.offsets)
