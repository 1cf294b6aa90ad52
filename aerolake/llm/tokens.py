"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library."""

import re
import string
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aerolake.llm.arrays import flags, hash_strings, find_sorted_matches, strings
from aerolake.llm.words import tokenize_on_whitespace

ID_BYTES = 4
# Each cached word takes about 50 bytes.
_MAX_REMEMBERED_WORDS = 600_000
# Longer words are not cached: they rarely recur, and in scripts without spaces they are whole paragraphs.
_MAX_REMEMBERED_CHARACTERS = 48
_MAX_REMEMBERED_IDS = 24

# ASCII and Latin-1 letters, and the ASCII punctuation that cannot start a contraction.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")
_PLAIN_WORD_PATTERN = (
    f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{re.escape(_PUNCTUATION)}]*)$"
)
_ONLY_LETTERS_RE = re.compile(f"[{_LETTERS}]+")
_PROBE_TEXT = " ".join(
    [
        f" It's  12\n{_LETTERS}\tword",
        *_LETTERS,
        *(f"Word{mark}" for mark in _PUNCTUATION),
        "",
    ]
)


class TextEncoder:
    """Encodes texts to the same IDs as the tokenizer with ``add_special_tokens=False``.

    If the tokenizer ignores case and whitespace, a word's encoding is independent of its context, so each distinct
    word is encoded only once, which is several times faster. A probe text detects whether this fast path applies.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, pre_tokenizer = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer,
        )
        self._spelling = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
            if pre_tokenizer
        }
        self._words = _TokenIdCache()
        probe_ids = self._encode_words(pa.array(_PROBE_TEXT.split()))
        self.by_word = b"".join(probe_ids.to_pylist()) == _encode(
            self._tokenizer, _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if not self.by_word:
            encoded = pa.array(
                [_encode(self._tokenizer, text) for text in strings(texts)],
                pa.large_binary(),
            )
            return (
                _flatten_ids(encoded),
                pc.binary_length(encoded).to_numpy() // ID_BYTES,
            )
        words = tokenize_on_whitespace(texts)
        encoded = self._encode_words(words.vocabulary)
        return _flatten_ids(encoded.take(words.codes)), words.totals(
            pc.binary_length(encoded).to_numpy() // ID_BYTES
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed IDs. Plain words are split into lowercased letters and trailing punctuation."""
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        parts = pa.concat_arrays(
            [pc.coalesce(pc.utf8_lower(letters), words), punctuation.fill_null("")]
        ).dictionary_encode()
        ids = self._words.look_up(parts.dictionary, self._encode_part).take(
            parts.indices
        )
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], pa.scalar(b"", ids.type)
        )

    def _encode_part(self, part: str) -> bytes:
        """Encode a word part. Letter-only parts skip the expensive normalization and pre-tokenization steps."""
        if not _ONLY_LETTERS_RE.fullmatch(part):
            return _encode(self._tokenizer, part)
        pre_tokenized = part if part.isascii() else part.translate(self._spelling)
        return _pack_ids([token.id for token in self._model.tokenize(pre_tokenized)])


class _TokenIdCache:
    """Cache of packed token IDs for previously encoded words.

    Entries are stored in flat arrays. Python objects would use several times the memory, much of which a worker would
    retain after its task. Lookups match by hash and then compare the word, so hash collisions are harmless.
    """

    def __init__(self) -> None:
        self._forget()

    def look_up(self, words: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
        """Return the packed IDs of distinct ``words``, calling ``encode`` only on cache misses."""
        if len(self._words) > _MAX_REMEMBERED_WORDS:
            self._forget()
        hashes = hash_strings(words).astype(np.uint32)
        hash_order = np.argsort(hashes)
        query_indices, match_indices = find_sorted_matches(
            self._hashes, hashes[hash_order]
        )
        hits = hash_order[query_indices]
        cache_indices = self._places[match_indices]
        is_match = flags(pc.equal(words.take(hits), self._words.take(cache_indices)))
        hits = hits[is_match]
        cache_indices = cache_indices[is_match]
        misses = hash_order[~np.isin(hash_order, hits)]
        new_ids = pa.array(
            map(encode, strings(words.take(misses))),
            pa.large_binary(),
            size=len(misses),
        )
        self._remember(words.take(misses), new_ids, hashes[misses])
        return pa.concat_arrays([self._ids.take(cache_indices), new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        """Cache the ``words`` that are within the length limits. Inputs must be sorted by ``hashes``."""
        is_cacheable = pc.utf8_length(words).to_numpy() <= _MAX_REMEMBERED_CHARACTERS
        is_cacheable &= (
            pc.binary_length(ids).to_numpy() <= _MAX_REMEMBERED_IDS * ID_BYTES
        )
        insert_positions = np.searchsorted(self._hashes, hashes[is_cacheable])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[is_cacheable])
        self._places = np.insert(
            self._places,
            insert_positions,
            len(self._words) + np.arange(len(insert_positions)),
        )
        self._words.extend(words.filter(is_cacheable))
        self._ids.extend(ids.filter(is_cacheable))

    def _forget(self) -> None:
        self._words, self._ids = _GrowingArray(pa.large_string()), _GrowingArray(
            pa.large_binary()
        )
        self._hashes, self._places = np.empty(0, np.uint32), np.empty(0, np.int32)


class _GrowingArray:
    """An Arrow large string or binary array that grows in place, since concatenation would double peak memory."""

    def __init__(self, kind: pa.DataType):
        self._kind = kind
        self._offsets = array("q", [0])
        self._content = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def extend(self, values: pa.Array) -> None:
        end_offsets = len(self._content) + np.cumsum(
            pc.binary_length(values).to_numpy(), dtype=np.int64
        )
        self._offsets.frombytes(end_offsets.tobytes())
        self._content += b"".join(strings(values.cast(pa.large_binary())))

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(self._kind, len(self), buffers).take(indices)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _flatten_ids(encoded: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(
        encoded.buffers()[2], np.uint32, encoded.total_values_length // ID_BYTES
    )
