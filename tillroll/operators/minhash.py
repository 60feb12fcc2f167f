"""MinHash signatures of character trigrams, computed for a batch of texts within a task."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Hashing this many texts at a time keeps the arrays within the CPU cache.
TEXTS_PER_CHUNK = 2048

# Differences between long texts cancel out in 64 bits, so those texts get wider parity bitmaps.
# Maps column name to (number of 64-bit words, trigram count above which it is computed).
WIDE_PARITY_SPECS = {"parity_256": (4, 64), "parity_1024": (16, 128)}

SIGNATURE_SCHEMA = (
    "grams array<bigint>, size int, parity bigint, buckets array<int>, "
    + ", ".join(f"{name} array<bigint>" for name in WIDE_PARITY_SPECS)
)


def compute_trigram_signatures(
    texts: list[str], n_bands: int, band_size: int
) -> pa.Array:
    """Return a signature struct per text, used to find, prune and score near-duplicate candidates.

    ``grams`` holds the distinct trigrams, each losslessly packed into an integer, and ``size`` is
    their count. ``parity`` is a 64-bit bitmap in which each trigram flips one bit. ``buckets``
    holds one key per LSH band, and is empty if the text is too short to contain a trigram. Each
    field in ``WIDE_PARITY_SPECS`` is null unless the trigram count exceeds its threshold.
    """
    multipliers = (
        _splitmix64(np.arange(1, n_bands * band_size + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    starts = range(0, max(len(texts), 1), TEXTS_PER_CHUNK)
    chunks = (texts[start : start + TEXTS_PER_CHUNK] for start in starts)
    return pa.concat_arrays(
        [
            _compute_chunk_signatures(chunk, multipliers.reshape(n_bands, -1))
            for chunk in chunks
        ]
    )


def compute_trigram_similarities(
    left_texts: list[str], right_texts: list[str]
) -> pa.Array:
    """Return the exact element-wise trigram Jaccard similarity of two lists of texts."""

    @lru_cache(maxsize=TEXTS_PER_CHUNK)
    def get_trigrams(text: str) -> np.ndarray:
        grams = np.sort(_pack_trigrams(text))
        return np.concatenate([grams[:1], grams[1:][grams[1:] != grams[:-1]]])

    def compute_jaccard(left_grams: np.ndarray, right_grams: np.ndarray) -> float:
        n_shared = len(np.intersect1d(left_grams, right_grams, assume_unique=True))
        return n_shared / max(len(left_grams) + len(right_grams) - n_shared, 1)

    return pa.array(
        map(
            compute_jaccard,
            map(get_trigrams, left_texts),
            map(get_trigrams, right_texts),
        ),
        pa.float64(),
    )


def _compute_chunk_signatures(
    texts: list[str], multipliers: np.ndarray
) -> pa.StructArray:
    grams, sizes = _extract_distinct_trigrams(texts)
    hashes = _splitmix64(grams).astype(np.uint32)
    has_grams = sizes > 0
    offsets = (np.cumsum(sizes) - sizes)[has_grams]

    parity = np.zeros(len(texts), dtype=np.uint64)
    parity[has_grams] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & 63), offsets)

    band_keys = np.empty((len(offsets), len(multipliers)), dtype=np.uint32)
    for band, band_multipliers in enumerate(multipliers):
        key = np.uint64(band << 32)
        for multiplier in band_multipliers:
            key = _splitmix64(key ^ np.minimum.reduceat(hashes * multiplier, offsets))
        band_keys[:, band] = key >> 32

    columns = {
        "grams": _to_list_array(grams.view(np.int64), sizes),
        "size": sizes.astype(np.int32),
        "parity": parity.view(np.int64),
        "buckets": _to_list_array(
            band_keys.ravel().view(np.int32), has_grams * len(multipliers)
        ),
    }
    for name, (n_words, size_threshold) in WIDE_PARITY_SPECS.items():
        columns[name] = _compute_wide_parities(
            hashes, sizes, n_words, sizes > size_threshold
        )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _compute_wide_parities(
    hashes: np.ndarray, sizes: np.ndarray, n_words: int, is_long: np.ndarray
) -> pa.ListArray:
    """Return a parity bitmap of ``n_words`` 64-bit words for each long text, and null otherwise."""
    hashes = hashes[np.repeat(is_long, sizes)]
    words = np.zeros(is_long.sum() * n_words, dtype=np.uint64)
    word_offsets = np.repeat(np.arange(0, len(words), n_words), sizes[is_long])
    np.bitwise_xor.at(
        words, word_offsets + (hashes >> 6) % n_words, np.uint64(1) << (hashes & 63)
    )
    return _to_list_array(words.view(np.int64), is_long * n_words, pa.array(~is_long))


def _extract_distinct_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct trigrams, concatenated in input order, and the count per text."""
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint16), lengths)
    in_same_text = text_ids[:-2] == text_ids[2:]
    grams = _pack_trigrams("".join(texts))[in_same_text]
    text_ids = text_ids[:-2][in_same_text]

    order = np.lexsort((grams, text_ids))
    grams, text_ids = grams[order], text_ids[order]
    is_first = np.ones(len(grams), dtype=bool)
    is_first[1:] = (grams[1:] != grams[:-1]) | (text_ids[1:] != text_ids[:-1])
    return grams[is_first], np.bincount(text_ids[is_first], minlength=len(texts))


def _pack_trigrams(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    return code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]


def _to_list_array(
    values: np.ndarray, sizes: np.ndarray, is_null: pa.Array | None = None
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]), values, mask=is_null
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
