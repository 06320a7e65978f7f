"""Encode text to token ids using a pretrained tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from civicspark.llm.batches import to_bytes_list, split_words

# Word cache capacity; uses about 150 MB per Python worker.
REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 256


class PretrainedTokenizer:
    """Encodes full texts without adding special tokens. Both methods return flattened ids and per-text token counts."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids_per_text = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text], np.int64
        )

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Equivalent to ``encode`` but several times faster, for tokenizers that split on whitespace and discard it.

        Only words missing from this worker's cache are passed to the tokenizer.
        """
        vocabulary, codes, text_indices = split_words(texts)
        ids_per_word = pa.array(
            self._ids_of(to_bytes_list(vocabulary)), pa.large_binary()
        ).take(codes)
        counts = (
            np.bincount(
                text_indices, pc.binary_length(ids_per_word).to_numpy(), len(texts)
            ).astype(np.int64)
            // 4
        )
        return (
            np.frombuffer(ids_per_word.buffers()[2] or b"", np.uint32, counts.sum()),
            counts,
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        ids_per_word = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(ids_per_word) if ids is None]
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._known and len(self._known) + len(miss_indices) > REMEMBERED_WORDS:
            self._known.popitem()
        for batch_indices in batched(miss_indices, _WORDS_PER_CALL):
            batch_words = [words[index].decode() for index in batch_indices]
            encoding = self._tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(batch_indices) + 1)
            )
            for index, (start, end) in zip(
                batch_indices, pairwise(byte_offsets.tolist()), strict=True
            ):
                ids_per_word[index] = self._known[words[index]] = ids[start:end]
        return ids_per_word
