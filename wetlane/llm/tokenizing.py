"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wetlane.llm.arrays import Texts, make_byte_lookup, lengths_to_offsets, ranges

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_WORDS_PER_CALL = 256


def read_tokenizer_definition(path: str) -> str:
    """Read a `tokenizers` JSON file as a string. It is serialized with the tasks, so executors do not need the file.

    Raises ValueError if the tokenizer's tokens could span the space before a word.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_on_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    spans_whitespace = any(
        {" ", "\n"} & set(token["content"]) or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    )
    if (
        not splits_on_words
        or spans_whitespace
        or any(config[key] for key in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


class WordwiseTokenizer:
    """Word-by-word encoder whose ids match encoding whole texts with `definition` and `add_special_tokens=False`."""

    def __init__(self, definition: str):
        # Each task has a single core, so extra threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        # Byte-level tokens use one character per byte, so string length equals byte length.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int32)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        self._starts_word = ~make_byte_lookup(
            _WHITESPACE_LEAD_BYTES
            + bytes(token.content.encode()[0] for token in added_tokens.values())
        )

    def encode(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text offsets for each text column."""
        split_columns = [
            self._split_before_words(Texts.of(column)) for column in columns
        ]
        dict_encoded = (
            pa.chunked_array([words for words, _ in split_columns])
            .dictionary_encode()
            .combine_chunks()
        )
        token_ids, token_offsets = self._encode_words(Texts.of(dict_encoded.dictionary))
        lengths = np.diff(token_offsets)
        word_indices = dict_encoded.indices.to_numpy()
        for (words, text_offsets), start in zip(
            split_columns,
            lengths_to_offsets([len(words) for words, _ in split_columns]),
            strict=False,
        ):
            indices = word_indices[start : start + len(words)]
            yield token_ids[
                ranges(token_offsets[indices], lengths[indices])
            ], lengths_to_offsets(lengths[indices])[text_offsets]

    def _encode_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in chunks to amortize call overhead, then recover word offsets from token byte lengths."""
        merge_mask = self._safe_cuts(words.data)[words.offsets] & (
            np.diff(words.offsets, append=len(words.data)) > 1
        )
        merge_mask[::_WORDS_PER_CALL] = False
        chunks = (
            Texts(words.data, words.offsets[~merge_mask])
            .to_arrow()
            .cast(pa.string())
            .to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        )
        token_ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *(np.array(chunk_ids, np.uint32) for chunk_ids in encoded),
            ]
        )
        return token_ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), words.offsets
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of byte offsets, including the end, where a byte-level pre-tokenizer always splits.

        A split is guaranteed before a space or newline that is not followed by whitespace or an added token.
        """
        split_mask = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        split_mask[space_offsets[self._starts_word[data[space_offsets + 1]]]] = True
        return split_mask

    def _split_before_words(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        split_mask = self._safe_cuts(texts.data)
        split_mask[texts.offsets - 1] = False
        split_mask[texts.offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        return Texts(texts.data, word_offsets).to_arrow(), np.searchsorted(
            word_offsets, texts.offsets
        )
