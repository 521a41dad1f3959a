"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's training sample, which a suffix automaton
finds with one transition per byte. The phrase count times the logarithm of the sample length estimates the
cross-entropy, and the language with the lowest estimate is predicted.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fixledger.llm.batches import apply_text_kernel, struct_array
from fixledger.llm.frames import with_struct_fields
from fixledger.llm.training import sample_texts

UNDETERMINED = "und"
# Parsing is vectorized across blocks. The trailing bytes of each block predict the start state of the next.
_BLOCK_BYTES, _GUESS_BYTES = 512, 96
# Per-task size limit for cached transition tables. Tables that do not fit are rebuilt on demand.
_TABLE_CACHE_BYTES = 192 << 20
_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class SuffixAutomaton(NamedTuple):
    """The minimal automaton that recognizes exactly the substrings of a language's sample. State 0 is the start."""

    language: str
    text_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    doc_id: str = "doc_id",
    label: str = "lang",
    text: str = "text",
    rows_per_language: int = 200,
    bytes_per_language: int = 128 << 10,
) -> list[SuffixAutomaton]:
    """Build one suffix automaton per label from a sample of its texts, capped by the row and byte limits.

    Rows with no label or no letters are ignored. ``doc_id`` is used only for sampling.
    """
    docs_with_letters = labelled_docs.filter(col(text).rlike(r"\p{L}"))
    sample = sample_texts(
        docs_with_letters, doc_id, label, text, rows_per_language, bytes_per_language
    )

    def build_automaton(group: pa.Table) -> pa.Table:
        sample_text = b" ".join(
            _normalize_text(data)
            for data in group.sort_by("position")["data"].to_pylist()
        )
        row = {
            "label": group["label"][0].as_py(),
            "size": len(sample_text),
            "edges": _build_automaton_edges(sample_text).tobytes(),
        }
        return pa.Table.from_pylist([row])

    automata = (
        sample.groupBy("label")
        .applyInArrow(build_automaton, "label string, size long, edges binary")
        .filter("size > 1")
    )
    return [
        SuffixAutomaton(
            language, size, *np.frombuffer(edges, np.int32).reshape(-1, 3).T
        )
        for language, size, edges in sorted(automata.collect())
    ]


def identify_language(
    docs: DataFrame, model: Sequence[SuffixAutomaton], text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, a softmax over the negated, weighted phrase counts.

    The result depends only on the text, with no limit on text or phrase length. Ties are broken by language name. Null
    texts and texts without letters get ``und`` and score 0, as do all texts if the model is empty.
    """
    labels = pa.array([automaton.language for automaton in model] + [UNDETERMINED])
    bits_per_phrase = np.log2([automaton.text_bytes for automaton in model])
    table_cache = {}

    def predict_batch(texts: pa.Array) -> pa.Array:
        normalized = [_normalize_text(data) for data in texts.to_pylist()]
        valid_indices = [i for i, data in enumerate(normalized) if data]
        predictions = np.full(len(texts), len(model))
        scores = np.zeros(len(texts))
        if model and valid_indices:
            phrase_counts = count_phrases(
                model, [normalized[i] for i in valid_indices], table_cache
            )
            costs = phrase_counts * (bits_per_phrase / bits_per_phrase.max())[:, None]
            predictions[valid_indices] = costs.argmin(axis=0)
            scores[valid_indices] = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        return struct_array(lang_pred=labels.take(predictions), score=scores)

    return with_struct_fields(
        docs, apply_text_kernel(predict_batch, "lang_pred string, score double", text)
    )


def count_phrases(
    model: Sequence[SuffixAutomaton],
    texts: Sequence[bytes],
    table_cache: dict | None = None,
) -> np.ndarray:
    """Count the phrases per automaton and non-empty text. ``table_cache`` reuses transition tables across calls."""
    sizes = np.array([len(data) for data in texts])
    # The padding byte never occurs in a sample, so each one adds one phrase and resets the automaton to its start state.
    block_counts = sizes // _BLOCK_BYTES + 1
    padded = b"".join(
        data + bytes(_BLOCK_BYTES - len(data) % _BLOCK_BYTES) for data in texts
    )
    block_matrix = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_BYTES).T
    )

    totals, table_cache = [], {} if table_cache is None else table_cache
    for automaton in model:
        parser = table_cache.get(automaton.language) or _build_transition_table(
            automaton
        )
        if (
            sum(table.nbytes for *_, table in (parser, *table_cache.values()))
            <= _TABLE_CACHE_BYTES
        ):
            table_cache[automaton.language] = parser
        phrase_counts = _count_block_phrases(block_matrix, *parser)
        totals.append(
            np.add.reduceat(phrase_counts, block_counts.cumsum() - block_counts)
            - (block_counts * _BLOCK_BYTES - sizes)
        )
    return np.array(totals)


def _count_block_phrases(
    block_matrix: np.ndarray, codes: np.ndarray, n_codes: int, table: np.ndarray
) -> np.ndarray:
    """Count the phrases that start in each block (one per matrix column), exactly as a sequential parse would.

    Greedy parses synchronize quickly from any starting point, so a block's predicted start state is usually correct.
    On a misprediction, such as inside a long phrase, the block is reparsed byte by byte from the correct state.
    """

    def scan_blocks(
        rows: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(states), np.int32)
        for row in rows:
            states = table.take(states + codes.take(row))
            counts += states < n_codes * n_codes
        return states, counts

    start_states = np.roll(
        scan_blocks(
            block_matrix[-_GUESS_BYTES:], np.zeros(block_matrix.shape[1], np.int32)
        )[0],
        1,
    )
    (end_states, phrase_counts), transitions = scan_blocks(
        block_matrix, start_states
    ), memoryview(table)
    for block in np.flatnonzero(start_states[1:] != end_states[:-1]) + 1:
        while block < len(end_states) and start_states[block] != end_states[block - 1]:
            state = start_states[block] = int(end_states[block - 1])
            states = [
                state := transitions[state + code]
                for code in codes.take(block_matrix[:, block]).tolist()
            ]
            end_states[block], phrase_counts[block] = state, np.count_nonzero(
                np.array(states) < n_codes * n_codes
            )
            block += 1
    return phrase_counts


def _normalize_text(data: bytes) -> bytes:
    """Return lowercase words surrounded by single spaces, without ASCII non-letters; empty if there are no letters."""
    text = data.decode(errors="replace")
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(
        [
            b"",
            *text.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split(),
            b"",
        ]
    )


def _build_automaton_edges(text: bytes) -> np.ndarray:
    """Build the suffix automaton's (source, byte, target) edges with the online algorithm of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][byte]
        if lengths[next_state] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = (
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    )
    return np.fromiter(edges, (np.int32, 3))


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return the byte-to-code map (0: unknown), the code count, and a flat table of next-row offsets by row and code.

    A missing transition starts a new phrase. It leads to one of the first ``n_codes`` rows, which are reserved for
    the first byte of a phrase, so phrase boundaries can be detected from the state alone.
    """
    alphabet = np.flatnonzero(np.bincount(automaton.symbols))
    codes = np.zeros(256, np.int32)
    n_codes = len(alphabet) + 1
    codes[alphabet] = np.arange(1, n_codes)
    table = np.tile(
        np.arange(n_codes, dtype=np.int32) * n_codes,
        (n_codes + automaton.targets.max() + 1, 1),
    )
    table[automaton.sources + n_codes, codes[automaton.symbols]] = (
        automaton.targets + n_codes
    ) * n_codes
    table[1:n_codes] = table[table[n_codes, 1:] // n_codes]
    return codes, n_codes, table.ravel()
