"""Task-local operations on word n-gram shingles: hashing, MinHash and exact intersection sizes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablesweep.llm.batches import mix_hashes, sizes_to_offsets, find_run_starts

# Maximum number of cells of a membership or permuted-hash matrix held in memory at once.
_MAX_MATRIX_CELLS = 2**21


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``n_words`` words.

    Texts are split on whitespace. A text with fewer than ``n_words`` words yields a single shingle
    of all its words, and a text with no words yields an empty set.
    """
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    word_ids = words.indices.to_numpy()
    is_word = pc.binary_length(words.dictionary).to_numpy()[word_ids] > 0
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        word_ids[is_word]
    ]
    offsets = sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()].tolist()
    ngram_hashes = _hash_ngrams(word_hashes, n_words)
    shingle_sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start < n_words:
            shingle_sets.append(
                _hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
        else:
            sorted_hashes = np.sort(ngram_hashes[start : end - n_words + 1])
            shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def _hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(len(word_hashes) - n_words + 1, 0), np.uint64)
    for shift in range(n_words):
        ngram_hashes = mix_hashes(
            ngram_hashes + word_hashes[shift : shift + len(ngram_hashes)]
        )
    return ngram_hashes


def minhash_shingles(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature: the minimum shingle under each random permutation.

    The permutations are defined by odd 32-bit ``multipliers``. Two sets have the same minimum
    shingle with probability equal to their Jaccard similarity.
    """
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    step = max(1, _MAX_MATRIX_CELLS // len(keys))
    min_indices = [
        (multipliers[i : i + step, None] * keys).argmin(1)
        for i in range(0, len(multipliers), step)
    ]
    return shingles[np.concatenate(min_indices)]


def overlaps(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Compute pairwise intersection sizes between ``sets[left]`` and ``sets[right]``.

    Sizes are computed by multiplying membership matrices. Shingles that occur in only one set are
    excluded, so entries that compare a set with itself are not meaningful.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    rows = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[
        order
    ]
    rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    intersection_sizes = np.zeros((len(sets[left]), len(sets[right])), np.int32)
    step = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, len(doc_freqs), step):
        counts = doc_freqs[start : start + step]
        membership = np.zeros((len(sets), len(counts)), np.float32)
        columns = np.repeat(np.arange(len(counts)), counts)
        membership[rows[offsets[start] : offsets[start + len(counts)]], columns] = 1
        intersection_sizes += (membership[left] @ membership[right].T).astype(np.int32)
    return intersection_sizes
