"""Tokenize batches of texts on ASCII whitespace into dictionary-encoded word ids."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fixledger.llm.batches import list_array, sizes_to_offsets

# Tokenize this many bytes at a time so that the word arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch: ``ids`` index into ``vocabulary``, and ``offsets`` mark text boundaries."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.arange(len(self.offsets) - 1).repeat(np.diff(self.offsets))

    def joined(self, selection: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words in ``selection`` (indices or a mask) into space-separated strings of ``sizes`` words each."""
        return pc.binary_join(
            list_array(sizes, self.vocabulary.take(self.ids[selection])), " "
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any span. Spans may overlap."""
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(self.ids) + 1)
            for bounds in (starts, ends)
        )
        return (start_counts - end_counts).cumsum()[:-1] > 0

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Drop the masked words and join each text's remaining words with single spaces."""
        return self.joined(
            ~drop_mask, np.diff(sizes_to_offsets(~drop_mask)[self.offsets])
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words. Two words share an id if and only if their bytes are identical."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        encoded.dictionary,
    )
