"""Tokenize text within a Spark task using ``tokenizers``, caching words to avoid re-encoding."""

import os
import re
import string
from array import array
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.words import (
    WHITESPACE,
    Words,
    make_binary_array,
    extract_byte_ranges,
    flatten_binary_array,
)

# A dict with this many pieces uses about 180 MB, including its hash table.
MAX_CACHED_PIECES = 1_390_000

# Text is split into pieces at whitespace and where one of these marks follows an ASCII letter.
PUNCTUATION = ".,;:!?"

_LATIN_LETTERS = [char for char in map(chr, range(0x250)) if char.isalpha()]
_TEXTS_PER_CALL = 1024


class TextEncoder:
    """Caching encoder that matches the tokenizer's output with ``add_special_tokens=False``.

    A word-level vocabulary (one that marks word ends and drops whitespace) produces the same ids
    whether a text is encoded whole or piece by piece, so only pieces missing from the per-process
    cache are tokenized. For any other vocabulary, texts are tokenized whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._known: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_known": {}}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def n_ids(self) -> int:
        return max(self.tokenizer.get_vocab().values()) + 1

    @cached_property
    def id_type(self) -> np.dtype:
        return np.dtype(np.uint16 if self.n_ids <= 1 << 16 else np.uint32)

    @cached_property
    def is_word_level(self) -> bool:
        if not getattr(self.tokenizer.model, "end_of_word_suffix", None):
            return False
        probes = [
            f"It's{m}{s} a1 é{s}of{m}x"
            for m in PUNCTUATION
            for s in WHITESPACE.decode()
        ]
        return self._encode_by_pieces(
            pa.array(probes)
        ).to_pylist() == self._encode_each(probes)

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from Latin letters to their normalized, pre-tokenized form.

        Words made of these letters can skip the normalizer and pre-tokenizer, which cost more than
        the model itself. The table is empty unless a run of them is pre-tokenized as one word.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(t.content.isalpha() for t in added_tokens)
        ):
            return {}

        def preprocess(text: str) -> list[str]:
            parts = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text))
            return [part for part, _ in parts]

        parts_by_letter = {letter: preprocess(letter) for letter in _LATIN_LETTERS}
        char_map = {
            ord(letter): parts[0]
            for letter, parts in parts_by_letter.items()
            if len(parts) == 1
        }
        probe = 2 * "".join(map(chr, char_map))
        return char_map if preprocess(probe) == [probe.translate(char_map)] else {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of an ``id_type`` array."""
        if self.is_word_level:
            return self._encode_by_pieces(texts)
        return pa.array(self._encode_each(texts.to_pylist()), pa.binary())

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encode = self.tokenizer.encode_batch_fast
        type_code = self.id_type.char
        return [
            array(type_code, encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in encode(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]

    def _encode_by_pieces(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        punct_offsets = np.flatnonzero(words.is_among(PUNCTUATION.encode()))
        split_offsets = punct_offsets[
            words.is_among(string.ascii_letters.encode())[punct_offsets - 1]
        ]
        starts = np.sort(np.append(words.starts, split_offsets), kind="stable")
        ends = np.sort(np.append(words.ends, split_offsets), kind="stable")
        pieces = extract_byte_ranges(words.data, starts, ends).dictionary_encode()

        encoded_pieces = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = flatten_binary_array(
            pa.array(encoded_pieces, pa.binary()).take(pieces.indices)
        )
        return make_binary_array(ids, offsets[np.searchsorted(starts, words.offsets)])

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded_pieces = list(map(self._known.get, pieces))
        miss_indices = [i for i, ids in enumerate(encoded_pieces) if ids is None]
        if len(self._known) + len(miss_indices) > MAX_CACHED_PIECES:
            # Evict the newer half of the cache, since frequent pieces tend to be cached first.
            self._known = dict(islice(self._known.items(), MAX_CACHED_PIECES // 2))
        for i, ids in zip(
            miss_indices, self._encode_new([pieces[i].decode() for i in miss_indices])
        ):
            encoded_pieces[i] = self._known[pieces[i]] = ids
        return encoded_pieces

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        char_map = self._spelling
        type_code = self.id_type.char
        if not char_map:
            return self._encode_each(pieces)
        latin_matches = list(
            map(re.compile(f"[{''.join(map(chr, char_map))}]+").fullmatch, pieces)
        )
        fallback_ids = iter(
            self._encode_each(
                [p for p, is_latin in zip(pieces, latin_matches) if not is_latin]
            )
        )
        tokenize = self.tokenizer.model.tokenize
        return [
            (
                array(
                    type_code,
                    [token.id for token in tokenize(piece.translate(char_map))],
                ).tobytes()
                if is_latin
                else next(fallback_ids)
            )
            for piece, is_latin in zip(pieces, latin_matches)
        ]
