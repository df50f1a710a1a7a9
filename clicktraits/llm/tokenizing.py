"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from clicktraits.llm.batches import (
    fast_to_pylist,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    release_memory,
    slice_batches,
)
from clicktraits.llm.broadcasts import broadcast

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_CACHED_WORDS = 2_000_000
_MAX_CACHE_BYTES = 128 << 20

# Each lookup scans the whole cache, so lookups are batched over this many bytes of text.
_MAX_LOOKUP_BYTES = 32 << 20

# The library is twice as fast when a call's results fit in the CPU cache.
_WORDS_PER_CALL = 64

# The Latin, Greek and Cyrillic alphabets lie below this code point.
_ALPHABETS_END = 0x500

# Covers spacing, contractions, digits, case and accents, where context-sensitive tokenizers fail if run word by word.
_PROBE_TEXT = (
    "It's  a test of the  cut,\n\n\nso 12 345 't e\u0301 \u00a0 ΟΔΟΣ Ünï\tsnake_case e.g. well-known . \n"
    "in the End!\r\n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _load_tokenizer(tokenizer_json: str) -> "Tokenizer":
    # Import lazily so that operators that do not tokenize work without the package.
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray, unsplit_indices: Iterable[int] = ()
) -> np.ndarray:
    """Return offsets of text starts and unambiguous byte-level word boundaries, not splitting ``unsplit_indices``."""
    is_visible = (data > 32) & (data < 127)
    is_newline = data == ord("\n")
    is_whitespace = is_newline | (data == ord(" "))
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_visible[1:] & (is_newline[:-1] | (is_letter[:-1] & ~is_letter[1:]))
    )
    # No whitespace character starts with these bytes in UTF-8.
    continues_word = np.append(is_visible | ((data >= 0xC3) & (data <= 0xE0)), False)
    continues_word[offsets] = False
    is_start[:-1] |= is_whitespace & continues_word[1:]
    for text_index in unsplit_indices:
        is_start[offsets[text_index] : offsets[text_index + 1]] = False
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _spellings(tokenizer: "Tokenizer") -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if pre_tokenize("a") != ["a"] or len(space_prefixed := pre_tokenize(" a")) != 1:
        return {}
    translation_table = {ord(" "): space_prefixed[0].removesuffix("a")}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
        translated = "".join(pre_tokenize(letter))
        if pre_tokenize(f" {letter}a{letter}") == [
            f"{translation_table[ord(' ')]}{translated}a{translated}"
        ]:
            translation_table[ord(letter)] = translated
    return translation_table


class EncodedBatch(NamedTuple):
    """A batch of ``rows``, their concatenated token ``ids``, and ``offsets`` marking each text's start plus the end."""

    rows: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray


class Encoder:
    """Encodes texts exactly as the tokenizer does without adding special tokens, then appends ``end_id`` to each.

    If the tokenizer splits on whitespace and punctuation, a word's ids do not depend on context, so each distinct
    word is encoded once and cached. Plain alphabetic words go directly to the tokenizer's model. Other tokenizers are
    detected with a probe text and receive whole texts. Texts that contain an added token are also encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self.end_id = end_id
        self._words = self._ids = pa.array([], pa.binary())
        tokenizer = _load_tokenizer(tokenizer_json)
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        data, offsets = to_byte_buffer(pa.array([_PROBE_TEXT]))
        words = [
            word.decode()
            for word in fast_to_pylist(
                from_byte_buffer(data, _find_word_starts(data, offsets))
            )
        ]
        full_text_ids, *per_word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *words)
        )
        can_split = tokenizer.pre_tokenizer is not None and full_text_ids == list(
            chain.from_iterable(per_word_ids)
        )
        added_token_patterns = [
            rf"\Q{token.content}\E"
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._uncut_pattern = (
            "(?i)" + ("|".join(added_token_patterns) or "^$") if can_split else "^"
        )
        self._spellings = _spellings(tokenizer) if can_split else {}

    @cached_property
    def _tokenizer(self) -> "Tokenizer":
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self._definition)

    def _tokenized(self, words: pa.Array, is_alphabetic: bool) -> pa.Array:
        """Return the token ids of each word as bytes."""
        texts = fast_to_pylist(words)
        tokenize = self._tokenizer.model.tokenize
        ids = [np.empty(0, np.uint32)]
        lengths = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            chunk = texts[start : start + _WORDS_PER_CALL]
            if is_alphabetic:
                tokens = list(
                    map(
                        tokenize,
                        "\n".join(chunk).translate(self._spellings).split("\n"),
                    )
                )
                ids.append(
                    np.fromiter(
                        map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32
                    )
                )
            else:
                tokens = [
                    encoding.ids
                    for encoding in self._tokenizer.encode_batch_fast(
                        chunk, add_special_tokens=False
                    )
                ]
                ids.append(np.fromiter(chain.from_iterable(tokens), np.uint32))
            lengths += map(len, tokens)
        return from_byte_buffer(np.concatenate(ids), lengths_to_offsets(lengths))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        letters = "".join(map(chr, self._spellings)).strip()
        is_alphabetic = np.asarray(
            pc.match_substring_regex(words, f"^ ?[{letters}]+$" if letters else "^$")
        )
        ids = pa.concat_arrays(
            [
                self._tokenized(words.filter(is_alphabetic == flag), flag)
                for flag in (False, True)
            ]
        )
        return ids.take(
            np.argsort(np.argsort(is_alphabetic, kind="stable"), kind="stable")
        )

    def _remember(self, words: list[pa.Array]) -> list[np.ndarray]:
        """Encode and cache any uncached ``words``, and return the cache index of every input word."""
        if (
            len(self._words) > _CACHED_WORDS
            or self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES
        ):
            self._words = self._ids = pa.array([], pa.binary())
        merged = pa.concat_arrays(words).dictionary_encode()
        release_memory()
        # Build the hash table on the incoming words and probe it with the cache, to avoid a cache-sized hash table.
        matches = pc.index_in(self._words, merged.dictionary)
        cache_indices = np.full(len(merged.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = merged.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        release_memory()
        self._ids = pa.concat_arrays(
            [self._ids, self._ids_of(new_words.cast(pa.string()))]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return np.split(
            cache_indices[merged.indices.to_numpy()],
            np.cumsum([len(chunk) for chunk in words]),
        )[:-1]

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        starts = _find_word_starts(
            data,
            offsets,
            np.flatnonzero(pc.match_substring_regex(texts, self._uncut_pattern)),
        )
        return from_byte_buffer(data, starts).dictionary_encode(), np.searchsorted(
            starts, offsets
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Yield size-bounded slices of ``batches`` with the token ids of their ``text`` column."""
        for batch in slice_batches(batches, "text", _MAX_LOOKUP_BYTES):
            chunks = [
                (rows, *self._split(rows["text"]))
                for rows in slice_batches([batch], "text")
            ]
            indices_by_chunk = self._remember(
                [words.dictionary for _, words, _ in chunks]
            )
            for (rows, words, first_word_indices), cache_indices in zip(
                chunks, indices_by_chunk, strict=True
            ):
                id_bytes, word_offsets = to_byte_buffer(
                    self._ids.take(cache_indices).take(words.indices)
                )
                offsets = word_offsets[first_word_indices] // 4
                ids = np.insert(id_bytes.view(np.uint32), offsets[1:], self.end_id)
                yield EncodedBatch(rows, ids, offsets + np.arange(len(offsets)))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Broadcast:
    """Broadcast an ``Encoder``, about the size of its vocabulary file. Workers reuse it across tasks."""
    return broadcast(
        spark, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )
