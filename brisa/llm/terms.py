"""Compute term frequencies for a batch of texts without allocating a Python object per term.

A term is a maximal run of Unicode letters, digits and combining marks, in lower case.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brisa.llm.arrays import byte_lengths, concatenated_bytes, segment_ids, runs

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_ASCII_SEPARATOR_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class TermCounts(NamedTuple):
    """Sparse term counts, sorted by text: ``vocabulary[terms[i]]`` occurs ``counts[i]`` times in text ``texts[i]``."""

    vocabulary: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace separators with spaces, using a byte lookup table for the common ASCII case."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    offsets = np.append(0, byte_lengths(lowercased).cumsum()).astype(np.int32)
    data = concatenated_bytes(lowercased).tobytes().translate(_ASCII_SEPARATOR_TO_SPACE)
    return pa.StringArray.from_buffers(
        len(lowercased), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the occurrences of each distinct term in each text. Null texts have no terms."""
    token_lists = pc.ascii_split_whitespace(_normalize_texts(texts))
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    pairs = segment_ids(token_lists.value_lengths().to_numpy())[
        is_nonempty.to_numpy(zero_copy_only=False)
    ]
    pairs <<= 32
    pairs |= encoded.indices.to_numpy()
    pairs.sort()
    starts, counts = runs(pairs)
    pairs = pairs[starts]
    return TermCounts(encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, counts)
