"""Language-independent surface features of text, for both whole documents and single lines."""

import math
from operator import eq

_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_DIGITS = b"0123456789"
_SENTENCE_TERMINATORS = tuple('.!?…。"”')

SHAPE_FEATURES = (
    "log_words",
    "log_word_length",
    "symbol_share",
    "digit_share",
    "shouted_word_share",
    "plain_word_share",
    "echoed_word_share",
    "word_variety",
    "ends_sentence",
)


def compute_shape_features(text: str, words: list[str]) -> list[float]:
    """Compute the `SHAPE_FEATURES` of a text and its words.

    `echoed_word_share` is the fraction of words that repeat the previous word. `word_variety` is the
    type-token ratio on a log scale, which makes it nearly independent of text length.
    """
    data = text.encode()
    num_bytes = max(len(data), 1)
    num_words = max(len(words), 1)
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / num_words),
        (len(data) - len(data.translate(None, _SYMBOLS))) / num_bytes,
        (len(data) - len(data.translate(None, _DIGITS))) / num_bytes,
        sum(map(str.isupper, words)) / num_words,
        sum(map(str.isalpha, words)) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        math.log1p(len(set(words))) / math.log1p(num_words),
        float(text.rstrip().endswith(_SENTENCE_TERMINATORS)),
    ]
