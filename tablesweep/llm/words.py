"""Split texts into the words that byte-level BPE encodes one by one, inside a task."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tablesweep.llm.batches import get_bytes_and_offsets

# The usual split pattern of byte-level BPE vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The bytes of text that are split at once.
SPLIT_BYTES = 12 * 2**20

# First bytes with which no white space character starts in UTF-8.
_IS_VISIBLE_START_BYTE = np.arange(256) > 0x20
_IS_VISIBLE_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_tokenizer_path(name: str) -> str:
    """The path of a file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class EncodedWords:
    """The ``distinct`` words of some texts, as bytes, and each text as ``codes`` into them."""

    distinct: pa.BinaryArray
    codes: pa.ListArray


def split_words(texts: pa.Array) -> EncodedWords:
    """The matches of :data:`WORD_PATTERN` in ``texts``, which hold no null.

    The pattern is slow, so it runs only on those distinct chunks that are not plainly one word.
    """
    chunks, edges = split_chunks(texts)
    distinct = chunks.dictionary.cast(pa.string())
    is_word = pc.match_substring_regex(distinct, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    whole = pa.ListArray.from_arrays(
        np.arange(is_word.sum() + 1), distinct.filter(is_word)
    )
    find_words = regex.compile(WORD_PATTERN).findall
    split = pa.array(map(find_words, distinct.filter(~is_word).to_pylist()), whole.type)
    places = np.where(is_word, is_word.cumsum(), len(whole) + (~is_word).cumsum()) - 1
    matches = pa.concat_arrays([whole, split]).take(places)
    words = matches.values.dictionary_encode()
    chunks_of_texts = pa.ListArray.from_arrays(edges, chunks.indices)
    words_of_chunks = pa.ListArray.from_arrays(matches.offsets, words.indices)
    return EncodedWords(
        words.dictionary.cast(pa.binary()),
        expand_codes(chunks_of_texts, words_of_chunks),
    )


def split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut ``texts`` where a match is sure to start, and tell at which chunk each text starts.

    That is at a space before a visible character, and at ASCII punctuation after an ASCII letter.
    """
    data, edges = get_bytes_and_offsets(texts)
    marks = np.flatnonzero(data[:-1] < ord("A"))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[edges] = True
    opens_word = (
        (data[marks] == ord(" "))
        & _IS_VISIBLE_START_BYTE[data[marks + 1]]
        & ~is_cut[marks + 1]
    )
    is_cut[marks] |= opens_word | _IS_ASCII_LETTER[data[marks - 1]]
    cuts = np.flatnonzero(is_cut)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers)
    return chunks.dictionary_encode(), np.searchsorted(cuts, edges)


def expand_codes(codes: pa.ListArray, meanings: pa.ListArray) -> pa.ListArray:
    """Replace each code in each list of ``codes`` by all items of ``meanings[code]``."""
    replaced = meanings.take(codes.values)
    return pa.ListArray.from_arrays(
        replaced.offsets.take(codes.offsets), replaced.values
    )
