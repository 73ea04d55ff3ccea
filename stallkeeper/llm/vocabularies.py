"""Adapters for pretrained tokenizers that expose only the token offsets needed for attribution.

Each loader imports its library lazily, so only the one for the vocabulary in use has to be installed.
"""

import base64
import os
from collections.abc import Callable

import numpy as np
import regex
from pyspark.sql import SparkSession

from stallkeeper.sources import filesystem

# Maps text to token start and end offsets in code points. A token covering part of a character spans the whole character.
SpanEncoder = Callable[[str], tuple[np.ndarray, np.ndarray]]

# Pre-tokenization pattern that splits text into words before byte-level BPE merges.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_FILE_BYTES = 64 * 2**20


def resolve_vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Return the URI of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], name))}"


def load_vocabulary(spark: SparkSession, path: str) -> SpanEncoder:
    """Load a span encoder from a `.tiktoken` rank file, a `tokenizers` `.json` file or a SentencePiece `.model`.

    The file (at most 64 MiB) is read once and broadcast, so executors do not need access to it. Each
    task initializes the tokenizer lazily on first use.
    """
    loaders = {
        ".tiktoken": _load_tiktoken_ranks,
        ".json": _load_tokenizer,
        ".model": _load_sentencepiece_encoder,
    }
    loader = loaders.get(os.path.splitext(path)[1])
    if loader is None:
        raise ValueError(f"{path} does not end in one of {', '.join(loaders)}")
    content = filesystem.read_bytes(spark, path)
    if len(content) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    broadcast_content, encoder = spark.sparkContext.broadcast(content), None

    def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        nonlocal encoder
        encoder = encoder or loader(broadcast_content.value)
        return encoder(text)

    return encode_spans


def _load_tiktoken_ranks(content: bytes) -> SpanEncoder:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "words", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters, so pre-tokenize with `regex`.
            word_encoding = tiktoken.Encoding(
                "word", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
            return np.concatenate(
                [
                    word_encoding.encode_ordinary(word)
                    for word in regex.findall(_WORD_PATTERN, text)
                ]
            )

    def encode_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
        byte_lengths = token_byte_lengths[encode(text)]
        byte_ends = byte_lengths.cumsum()
        is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        cumulative_chars = is_char_start.cumsum()
        return (
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    return encode_spans


def _load_tokenizer(content: bytes) -> SpanEncoder:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: _spans_to_arrays(
        tokenizer.encode(text, add_special_tokens=False).offsets
    )


def _load_sentencepiece_encoder(content: bytes) -> SpanEncoder:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: _spans_to_arrays(
        processor.encode_as_offset_mapping(text)["offsets"]
    )


def _spans_to_arrays(spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array(spans, np.int64).reshape(-1, 2).T)
