"""Toxicity scoring with a weighted lexicon, matched in one pass by an Aho-Corasick automaton.

Texts and terms are normalized the same way, so matching is robust to case, accents, homoglyphs,
invisible characters and leetspeak digits.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.batches import (
    Columns,
    with_batch_columns,
    flat_map_batches,
    text_bytes,
)
from assayhouse.llm.training import SampleLimits, labelled_sample

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХІЈЅавекмнорстухіјѕԁ", "abekmhopctyxijsabekmhopctyxijsd")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "abezhikmnoptyxaeikvoptux")),
    **dict(zip("0345789", "oeastbg")),
}
# "1" can mean either "i" or "l", so normalization keeps it and it is resolved at match time.
_I_OR_L_PATTERN = re.compile("[il]")
# These symbols are treated as letters only when directly followed by a word character.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s"}
_SYMBOL_AS_LETTER_PATTERN = re.compile(r"[@$](?=\w)")

# Default English lexicon: common insults and abuse, context-dependent insults and allowlisted phrases.
_INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "scum",
    "scumbag*",
    "stupid",
)
_MILD_INSULTS = (
    "clown",
    "disgusting",
    "dumb",
    "jerk",
    "loser*",
    "pathetic",
    "trash",
    "worthless",
)
_ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can*",
    "winners and losers",
)

# Match rates are per this many words. It is also added to each text's word count for smoothing.
_REFERENCE_WORD_COUNT = 100

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
# Minimum ratio of a candidate term's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 3
_WEIGHT_CHOICES = np.array([0, 0.5, 0.75, 1, 1.5, 2, 3, 4, 6, 10, 16])
_LABEL_NOISE_RATE = 0.02
# Log-likelihood penalty for changing a weight, set above the gain from fitting any single text.
_COST_PER_CHANGE = 4.0
_COST_PER_UNIT = 0.5


class _NormalizationTable(dict):
    """Lazily populated translation table for ``str.translate``."""

    def __missing__(self, codepoint: int) -> str:
        chars = []
        for char in unicodedata.normalize("NFKD", chr(codepoint)):
            if char.isalnum():
                chars.append(_HOMOGLYPHS.get(char, char.casefold()))
            elif unicodedata.category(char) not in ("Mn", "Mc", "Cf"):
                chars.append(" ")
        self[codepoint] = "".join(chars)
        return self[codepoint]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    return (
        _SYMBOL_AS_LETTER_PATTERN.sub(lambda match: _SYMBOL_TO_LETTER[match[0]], text)
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


def _term_pattern(term: str) -> str:
    return " " + " ".join(normalize_words(term)) + ("" if term.endswith("*") else " ")


def _normalize_i_homoglyphs(normalized_text: str) -> str:
    return normalized_text.replace("1", "i").replace("l", "i")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms of one or more whole words. A trailing ``*`` prefix-matches the last word.

    A single match of weight 2 in a 100-word text scores 0.5. Matches inside an ``exceptions``
    phrase are ignored. Exceptions use the same syntax as terms.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton that treats i, l and 1 as equal. Each hit lists candidates, lowest priority first."""
        entries = [
            (_term_pattern(term), term)
            for term in sorted(self.weights, key=self.weights.get)
        ]
        entries += [(_term_pattern(phrase), None) for phrase in self.exceptions]
        candidates_by_key = defaultdict(list)
        for pattern, term in entries:
            regex = re.compile(_I_OR_L_PATTERN.sub(r"[\g<0>1]", re.escape(pattern)))
            candidates_by_key[_normalize_i_homoglyphs(pattern)].append((regex, term))
        automaton = ahocorasick.Automaton()
        for key, candidates in candidates_by_key.items():
            automaton.add_word(key, (len(key), candidates))
        automaton.make_automaton()
        return automaton

    def _matches(self, normalized_text: str) -> Iterator[tuple[int, int, str | None]]:
        """Yield (start, inclusive end, term) for each match. The term is None for exceptions."""
        for end, (length, candidates) in self._automaton.iter(
            _normalize_i_homoglyphs(normalized_text)
        ):
            start = end + 1 - length
            if matched_terms := [
                term
                for regex, term in candidates
                if regex.match(normalized_text, start)
            ]:
                yield start, end, matched_terms[-1]

    def rates(self, text: bytes) -> dict[str, float]:
        """Return each matched term's smoothed rate per 100 words, ignoring matches in exceptions."""
        if not self.weights:
            return {}
        words = normalize_words(text.decode(errors="replace"))
        matches = list(self._matches(f" {' '.join(words)} "))
        allowed_positions = {
            pos for start, end, term in matches if not term for pos in range(start, end)
        }
        counts = Counter(
            term
            for start, end, term in matches
            if term and not {start, end - 1} <= allowed_positions
        )
        return {
            term: n * _REFERENCE_WORD_COUNT / (len(words) + _REFERENCE_WORD_COUNT)
            for term, n in counts.items()
        }


ENGLISH = Lexicon(
    {**dict.fromkeys(_INSULTS, 6.0), **dict.fromkeys(_MILD_INSULTS, 2.0)},
    _ALLOWED_PHRASES,
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the sorted list of matched ``terms``.

    The score increases with the weighted matches per 100 words. Each row is scored independently,
    using only its full text. Null or empty text scores 0.
    """

    def score_batch(texts: pa.Array) -> Columns:
        term_rates = [lexicon.rates(text) for text in texts.to_pylist()]
        raw_scores = [
            sum(lexicon.weights[term] * rates[term] for term in rates)
            for rates in term_rates
        ]
        return {
            "score": _score(np.array(raw_scores, float)),
            "terms": list(map(sorted, term_rates)),
        }

    return with_batch_columns(docs, score_batch, "score double, terms array<string>")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH,
    limits: SampleLimits = SampleLimits(),
    max_terms: int = 1000,
) -> Lexicon:
    """Extend a lexicon with words and stems that predict a ``label`` of 1.

    Weights are fitted on a ``labelled_sample``, using its ``max_terms`` most discriminative terms
    as candidates. Weights in ``base_lexicon`` change only where the labels contradict them, so the
    lexicon is unchanged if there are no labels.
    """
    sample = labelled_sample(docs, labels, limits).select("draw", "label", text_bytes())
    terms = sorted(
        {*_select_discriminative_terms(sample, max_terms), *base_lexicon.weights}
    )
    candidates = replace(
        base_lexicon,
        weights={term: base_lexicon.weights.get(term, 0.0) for term in terms},
    )
    term_to_index = {term: index for index, term in enumerate(terms)}

    def extract_features(texts: pa.Array) -> Columns:
        term_rates = [candidates.rates(text) for text in texts.to_pylist()]
        return {
            "terms": [[term_to_index[term] for term in rates] for rates in term_rates],
            "rates": [list(rates.values()) for rates in term_rates],
        }

    features = with_batch_columns(
        sample, extract_features, "terms array<int>, rates array<float>"
    ).drop("text")
    initial_weights = np.array(list(candidates.weights.values()))
    weights = _fit_weights(features.toArrow().sort_by("draw"), initial_weights).tolist()
    return replace(
        base_lexicon, weights={term: w for term, w in zip(terms, weights) if w > 0}
    )


def _score(raw_scores: np.ndarray) -> np.ndarray:
    squares = np.maximum(raw_scores, 0) ** 2
    return squares / (1 + squares)


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    num_toxic, num_texts = sample.agg(F.count_if("label"), F.count("*")).first()
    toxic_count = F.sum("toxic")
    lift = toxic_count / (
        (F.sum("clean") + 1) * (num_toxic + 1) / (num_texts - num_toxic + 1)
    )
    ranked = (
        flat_map_batches(sample, _count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(
            F.when(
                (toxic_count > 1) & (lift >= _MIN_LIFT), toxic_count * F.log(lift)
            ).alias("merit")
        )
        .dropna()
        .orderBy(F.desc("merit"), "term")
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def _count_terms(part: pa.RecordBatch) -> Columns:
    """Count each word's toxic and clean document frequency. A stem sums the counts of its words."""
    counts = {True: Counter(), False: Counter()}
    for label, text in zip(part["label"].to_pylist(), part["text"].to_pylist()):
        counts[label].update(
            set(normalize_words(text.decode(errors="replace").replace("1", "i")))
        )
    for counter in counts.values():
        for word, count in list(counter.items()):
            for length in range(
                _STEM_LENGTHS.start, min(_STEM_LENGTHS.stop, len(word) + 1)
            ):
                counter[f"{word[:length]}*"] += count
    terms = [
        term
        for term in {*counts[True], *counts[False]}
        if len(term) <= _MAX_TERM_LENGTH
    ]
    return {
        "term": terms,
        "toxic": [counts[True].get(term, 0) for term in terms],
        "clean": [counts[False].get(term, 0) for term in terms],
    }


def _fit_weights(features: pa.Table, initial_weights: np.ndarray) -> np.ndarray:
    """Fit term weights by greedy coordinate ascent on the penalized log-likelihood of the labels."""
    row_indices = pc.list_parent_indices(features["terms"].combine_chunks()).to_numpy()
    term_indices, rates = (
        pc.list_flatten(features[name]).to_numpy() for name in ("terms", "rates")
    )
    is_toxic = features["label"].to_numpy()[row_indices]

    def log_likelihoods(raw_scores: np.ndarray) -> np.ndarray:
        probs = _LABEL_NOISE_RATE + (1 - 2 * _LABEL_NOISE_RATE) * _score(raw_scores)
        return np.bincount(
            term_indices,
            np.log(np.where(is_toxic, probs, 1 - probs)),
            len(initial_weights),
        )

    def penalties(weights: np.ndarray) -> np.ndarray:
        return _COST_PER_CHANGE * (
            weights != initial_weights
        ) + _COST_PER_UNIT * np.abs(weights - initial_weights)

    weights = initial_weights.copy()
    while len(row_indices):
        raw_scores = np.bincount(row_indices, weights[term_indices] * rates)[
            row_indices
        ]
        scores_without_term = raw_scores - weights[term_indices] * rates
        objectives = [
            log_likelihoods(scores_without_term + w * rates) - penalties(w)
            for w in _WEIGHT_CHOICES
        ]
        gains = np.array(objectives) - (
            log_likelihoods(raw_scores) - penalties(weights)
        )
        best_choice, best_term = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_choice, best_term] < 1e-6:
            break
        weights[best_term] = _WEIGHT_CHOICES[best_choice]
    return weights
