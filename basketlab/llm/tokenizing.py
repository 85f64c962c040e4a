"""Encode text with a `tokenizers` definition, caching the token IDs of distinct words per task."""

from itertools import batched
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from basketlab.llm.support.tasks import (
    as_lists,
    list_lengths,
    lengths_to_offsets,
    split_words,
)

MAX_CACHED_BYTES = 64 * 2**20
WORDS_PER_CALL = 64
# Never occurs inside a word, so it can serve as a special token that ends each word's IDs.
SEPARATOR = "\n"
# A tokenizer counts as whitespace-insensitive if it encodes this the same whole and word by word.
SPACING_PROBE = " It's 42,  then\n\n\tmore. "


class TextEncoder:
    """Encodes batches of texts as the tokenizer would, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = self._for_letters = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _ignores_spacing(self._tokenizer)
        if self._by_word:
            if _can_skip_preprocessing(self._tokenizer):
                self._for_letters = Tokenizer(self._tokenizer.model)
            self._tokenizer.add_special_tokens([SEPARATOR])
            self._for_letters.add_special_tokens([SEPARATOR])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        if not self._by_word:
            encoded = [_ids(self._tokenizer, text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        distinct_words, word_indices, word_counts = split_words(texts)
        encoded = self._look_up(distinct_words.cast(pa.string())).take(word_indices)
        offsets = lengths_to_offsets(list_lengths(encoded))[
            lengths_to_offsets(word_counts)
        ]
        return encoded.flatten().to_numpy(), np.diff(offsets)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHED_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_lowercase = np.array(
            pc.match_substring_regex(words.take(misses), "^[a-z]+$")
        )
        for tokenizer, indices in [
            (self._for_letters, misses[is_lowercase]),
            (self._tokenizer, misses[~is_lowercase]),
        ]:
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            self._ids = pa.concat_arrays(
                [self._ids, _encode_words(tokenizer, words.take(indices))]
            )
        return self._ids.take(cache_indices)


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    batches = batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
    encoded = [_ids(tokenizer, SEPARATOR.join([*batch, ""])) for batch in batches]
    ids = np.concatenate([np.zeros(0, np.int32), *encoded])
    separator_indices = np.flatnonzero(ids == tokenizer.token_to_id(SEPARATOR))
    return as_lists(
        np.delete(ids, separator_indices), np.diff(separator_indices, prepend=-1) - 1
    )


def _ignores_spacing(tokenizer: Tokenizer) -> bool:
    per_word_ids = np.concatenate(
        [_ids(tokenizer, word) for word in SPACING_PROBE.split()]
    )
    return np.array_equal(_ids(tokenizer, SPACING_PROBE), per_word_ids)


def _can_skip_preprocessing(tokenizer: Tokenizer) -> bool:
    """Check whether a-z words can skip normalization and pre-tokenization, the slowest steps."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    normalized = (
        normalizer.normalize_str(ascii_lowercase) if normalizer else ascii_lowercase
    )
    pieces = (
        [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        if pre_tokenizer
        else [normalized]
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return pieces == [ascii_lowercase] and not any(
        token.content.isalpha() for token in added_tokens
    )
