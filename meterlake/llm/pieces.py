r"""Pre-tokenize texts into the pieces within which byte-level BPE applies its merges.

The pieces are the special tokens and, between them, the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on nearby characters. All piece starts in a slice
can therefore be found with vectorized operations, and they are identical in any substring that
includes :func:`reach` bytes of surrounding context.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from meterlake.llm.arrays import ranges

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_CHAR_CLASS_CACHE = np.zeros(0x110000, np.uint8)
_MAX_UTF8_CHAR_BYTES = 4


def reach(special_tokens: Collection[bytes]) -> int:
    """Return an upper bound on the bytes of context that can affect whether a piece starts."""
    longest_contraction = max(map(len, CONTRACTIONS))
    return (
        longest_contraction
        + 2 * _MAX_UTF8_CHAR_BYTES
        + max(map(len, special_tokens), default=0)
    )


def find_piece_offsets(
    data: bytes, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte offsets of all piece boundaries in a buffer of concatenated UTF-8 texts."""
    size = len(data)
    byte_values = np.frombuffer(data + bytes(_MAX_UTF8_CHAR_BYTES), np.uint8)
    classes = _classify_bytes(data, byte_values[:size])
    special_spans = _find_special_token_spans(data, text_offsets, special_tokens)
    # Matching never looks across a text or special-token boundary.
    is_hard_boundary = np.zeros(len(byte_values), bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[special_spans] = True

    is_start = is_hard_boundary[: size + 1].copy()
    class_changes = classes[1:] != classes[:-1]
    is_start[1:size] |= class_changes & (byte_values[:size][:-1] != ord(" "))
    # Split off the last whitespace character before other text; a plain space joins that text.
    last_whitespace = np.flatnonzero(
        class_changes & (classes[:-1] == _SPACE) & ~is_hard_boundary[1:size]
    )
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        last_whitespace -= byte_values[last_whitespace] >> 6 == 0b10
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start & (byte_values[: size + 1] == ord("'")))
    for contraction in CONTRACTIONS:
        idx = apostrophes
        for offset in range(1, len(contraction)):
            idx = idx[
                (byte_values[idx + offset] == contraction[offset])
                & ~is_hard_boundary[idx + offset]
            ]
        is_start[idx + 1], is_start[idx + len(contraction)] = False, True

    span_starts, span_ends = special_spans.T
    is_start[ranges(span_starts + 1, span_ends - span_starts - 1)] = False
    return np.flatnonzero(is_start)


def _classify_bytes(data: bytes, byte_values: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_table = _classify_code_points(np.arange(128)).tobytes() + bytes(128)
    classes = np.frombuffer(data.translate(ascii_table), np.uint8).copy()
    is_non_ascii = byte_values > 127
    non_ascii_bytes = byte_values[is_non_ascii]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[is_non_ascii] = _classify_code_points(code_points)[
        np.cumsum(non_ascii_bytes >= 0xC0, dtype=np.int32) - 1
    ]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Unicode versions disagree on what is a letter, so classes are derived by probing the
    ``tokenizers`` library, which the tokenizer files are built for.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.unique(code_points[_CHAR_CLASS_CACHE[code_points] == _UNSEEN]):
        matching_classes = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1
        )
        _CHAR_CLASS_CACHE[code_point] = next(matching_classes, _SPACE)
    return _CHAR_CLASS_CACHE[code_points]


def _find_special_token_spans(
    data: bytes, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of each special token. A token can't span two texts."""
    spans = []
    if any(token in data for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in zip(text_offsets, text_offsets[1:]):
            spans += (match.span() for match in pattern.finditer(data, start, end))
    return np.array(spans, np.int64).reshape(-1, 2)
