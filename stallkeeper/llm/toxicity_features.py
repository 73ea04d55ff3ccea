"""Dense features for toxicity classification."""

import math
import re
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Common English insults and profanity. Everything else, in any language, is learned from labels.
SEED_WORDS = frozenset(
    """asshole bastard bitch bullshit crap creep dickhead disgusting dumb dumbass filth fool freak fuck fucker fucking
    idiot idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit slut stupid twat ugly wanker
    whore worthless""".split()
)
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes vosotros".split()
)
# Maps leetspeak digits and symbols to the letters they replace, and removes separators.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*.-_")
_REPEATED_CHAR_PATTERN = re.compile(r"(\w)\1\1\1*")
_STRIP_CHARS = string.punctuation + "¡¿«»“”„‘’…"

_STEM_LENGTHS = (3, 4, 5, 6, 8)
_PROXIMITY_WINDOW = 4
# Each task caches harmless tokens, so common ones are checked only once. These limit cache size and token length.
_MOST_REMEMBERED = 200_000
_LONGEST_REMEMBERED = 20

NUM_TIERS = 3
FEATURES = (
    "seed_density",
    *(
        f"{measure}_of_tier_{tier}"
        for tier in range(1, NUM_TIERS + 1)
        for measure in ("density", "distinct_words")
    ),
    "second_person_density",
    "addressed_density",
    "second_person_closeness",
    "capital_share",
    "exclamation_rate",
    "question_rate",
    "obfuscation_rate",
    "log_words",
)


def extract_stems(word: str) -> set[str]:
    """Return the prefixes of a word used as stems. A short word is also its own stem, marked by a trailing space."""
    terminated = f"{word} "
    return {terminated[:length] for length in _STEM_LENGTHS}


def stem_rates(text: str) -> list[tuple[str, float]]:
    """Return each stem with the fraction of the text's words that have it."""
    tokens = text.lower().split()
    stem_counts = Counter()
    for token, count in Counter(tokens).items():
        for stem in extract_stems(_deobfuscate(token.strip(_STRIP_CHARS))):
            stem_counts[stem] += count
    return [(stem, count / len(tokens)) for stem, count in stem_counts.items()]


@dataclass(frozen=True)
class Lexicon:
    """Whole-word `seed_words`, and learned `stems` with tiers from 1 (weak evidence) to `NUM_TIERS` (strong)."""

    seed_words: frozenset[str]
    stems: Mapping[str, int]


class ToxicityFeatureExtractor:
    """Callable that computes a text's `FEATURES` using a lexicon. All features are 0 for a text without words."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._beginnings = {
            entry[: _STEM_LENGTHS[0]].rstrip()
            for entry in (*lexicon.stems, *lexicon.seed_words)
        }
        self._harmless: set[str] = set()

    def __call__(self, text: str) -> list[float]:
        tokens = text.lower().split()
        counts = Counter(tokens)
        # Index 0 is for seed words. Tiers are cumulative: each also counts the words of higher tiers.
        hits = [0] * (NUM_TIERS + 1)
        distinct_words = [set() for _ in range(NUM_TIERS + 1)]
        offensive_tokens = set()
        pronouns = set()
        num_obfuscated = 0
        for token in set(counts) - self._harmless:
            raw_word = token.strip(_STRIP_CHARS)
            count = counts[token]
            word = _deobfuscate(raw_word)
            num_obfuscated += count * (word != raw_word)
            if word in _SECOND_PERSON_PRONOUNS:
                pronouns.add(token)
            if word[: _STEM_LENGTHS[0]] in self._beginnings:
                for index in self._lists_with(word):
                    hits[index] += count
                    distinct_words[index].add(word)
                    offensive_tokens.add(token)
            is_harmless = (
                word == raw_word
                and token not in offensive_tokens
                and token not in pronouns
            )
            if (
                is_harmless
                and len(token) <= _LONGEST_REMEMBERED
                and len(self._harmless) < _MOST_REMEMBERED
            ):
                self._harmless.add(token)

        num_words = max(len(tokens), 1)
        distances = _nearest_target_distances(tokens, offensive_tokens, pronouns)
        return [
            hits[0] / num_words,
            *(
                value
                for tier in range(1, NUM_TIERS + 1)
                for value in (hits[tier] / num_words, len(distinct_words[tier]))
            ),
            sum(counts[token] for token in pronouns) / num_words,
            np.count_nonzero(distances <= _PROXIMITY_WINDOW) / num_words,
            1 / (1 + distances.min(initial=np.inf)),
            sum(map(str.isupper, text.split())) / num_words,
            text.count("!") / num_words,
            text.count("?") / num_words,
            num_obfuscated / num_words,
            math.log1p(len(tokens)),
        ]

    def _lists_with(self, word: str) -> range:
        if word in self._lexicon.seed_words:
            return range(NUM_TIERS + 1)
        return range(
            1, 1 + max(self._lexicon.stems.get(stem, 0) for stem in extract_stems(word))
        )


def _deobfuscate(word: str) -> str:
    """Normalize obfuscated spellings such as "1d10t", "i.d.i.o.t" and "idiooot"."""
    if not word.isalpha() and any(map(str.isalpha, word)):
        word = word.translate(_LEETSPEAK_TABLE)
    return (
        _REPEATED_CHAR_PATTERN.sub(r"\1", word)
        if _REPEATED_CHAR_PATTERN.search(word)
        else word
    )


def _nearest_target_distances(
    tokens: list[str], sources: set[str], targets: set[str]
) -> np.ndarray:
    """Return the distance in words from each occurrence of a source token to the nearest target token."""
    if not sources or not targets:
        return np.empty(0)
    source_positions, target_positions = (
        np.flatnonzero(np.fromiter(map(group.__contains__, tokens), bool))
        for group in (sources, targets)
    )
    target_positions = np.concatenate([[-np.inf], target_positions, [np.inf]])
    next_target = np.searchsorted(target_positions, source_positions)
    return np.minimum(
        source_positions - target_positions[next_target - 1],
        target_positions[next_target] - source_positions,
    )
