"""Encode text to SentencePiece token ids and decode token ids back to text.

An Aho-Corasick automaton built from the vocabulary scans each word once. At each position, its output links list
the pieces ending there, and each piece relaxes that position's best score, giving a single-pass Viterbi search.

Unigram scores are log-probabilities, so the highest-scoring path is the encoding. BPE scores are merge priorities,
so a piece may only follow another if applying the merges would reproduce that pair. This constraint leaves exactly
one valid path: the segmentation the model was trained on.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fixledger.errors import InputError
from fixledger.functions.expressions import ColumnOrName
from fixledger.llm.batches import (
    get_bytes_and_offsets,
    list_array,
    apply_text_kernel,
    struct_array,
)
from fixledger.llm.frames import with_struct_fields

SPACE_MARK = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10
# Larger batches deduplicate more words, but each input byte needs about 20 bytes of memory.
_BATCH_BYTES = 2 << 20
_PAIR_CACHE_SIZE = 1_000_000
_NO_PATH = ("", None, -math.inf, 0)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with literal spaces in its pieces. ``surfaces`` holds each id's decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    follows_merges: bool
    prefix: str
    normalizer: SentencePieceProcessor | None

    def normalized(self, text: str) -> str:
        """Normalize text to the form used by the vocabulary."""
        if self.normalizer:
            return self.normalizer.normalize(text).replace(SPACE_MARK, " ")
        return self.prefix + text if text else ""


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model file. The model is serialized with tasks, so executors do not need the file."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or trainer.treat_whitespace_as_suffix
    ):
        raise InputError(
            "only unigram and BPE models whose spaces lead their words are supported"
        )

    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for token_id, piece in enumerate(proto.pieces):
        text = piece.piece.replace(SPACE_MARK, " ")
        if piece.type == piece_types.NORMAL:
            ids[text], scores[text] = token_id, piece.score
            surfaces.append(text.encode())
        elif piece.type == piece_types.BYTE:
            byte_ids[int(text[1:-1], 16)] = token_id
            surfaces.append(bytes.fromhex(text[3:-1]))
        elif piece.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )
        else:
            raise InputError(
                f"user-defined and unused pieces, such as {piece.piece!r}, are not supported"
            )
    needs_normalizer = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    return PieceModel(
        ids=ids,
        scores=scores,
        byte_ids=byte_ids,
        unknown_id=trainer.unk_id,
        surfaces=surfaces,
        follows_merges=trainer.model_type == TrainerSpec.BPE,
        prefix=" " if normalizer.add_dummy_prefix else "",
        normalizer=(
            SentencePieceProcessor(model_file=path) if needs_normalizer else None
        ),
    )


def encode_texts(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add untruncated ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Null and empty texts have no tokens. The result depends only on the text. Out-of-vocabulary characters use
    byte fallback if the model supports it, as does a literal U+2581, so that it does not decode to a space.
    Ties between equally scored paths go to the one with the longer last piece.
    """
    encoder = _Encoder(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        token_ids = encoder.encode(texts)
        round_trip = pc.equal(_decode(model, token_ids), texts)
        return struct_array(
            token_ids=token_ids,
            n_tokens=token_ids.value_lengths(),
            round_trip=round_trip,
        )

    output_schema = "token_ids array<int>, n_tokens int, round_trip boolean"
    return with_struct_fields(
        docs, apply_text_kernel(encode_batch, output_schema, text, _BATCH_BYTES)
    )


def decode_ids(model: PieceModel, token_ids: ColumnOrName = "token_ids") -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids are dropped, null and out-of-range ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(id_lists.is_null(), None, _decode(model, id_lists))

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(token_ids).cast("string"))


def _decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = pa.array(model.surfaces).take(
        np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    )
    texts = pc.binary_join(
        list_array(id_lists.value_lengths().fill_null(0).to_numpy(), pieces), b""
    )
    without_prefix = pc.binary_replace_slice(texts, 0, len(model.prefix), "")
    return pc.if_else(pc.starts_with(texts, model.prefix), without_prefix, texts)


class _Encoder:
    """Per-task Viterbi encoder."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.merges = _MergeRule(model.scores)
        self.unknown_score = min(model.scores.values(), default=0) - _UNKNOWN_PENALTY
        self.longest = max(map(len, model.ids), default=1)
        self.spans_words = any(" " in piece.lstrip(" ") for piece in model.ids)
        self.moves, self.failures, self.outputs = _build_aho_corasick(model.scores)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids. Each distinct word is encoded once, unless pieces cross word boundaries."""
        normalized = (
            self.model.normalized(text.as_py().decode(errors="replace"))
            for text in texts
        )
        data, offsets = get_bytes_and_offsets(
            pa.array(normalized, pa.large_string(), size=len(texts))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()

        order = pc.sort_indices(words.dictionary).to_numpy()
        ids, id_offsets = array("i"), array("i", [0])
        for path in self._best_paths(
            words.dictionary.take(order).to_numpy(zero_copy_only=False)
        ):
            ids.extend(self._ids_of(path))
            id_offsets.append(len(ids))
        encoded = (
            pa.ListArray.from_arrays(np.array(id_offsets), np.array(ids))
            .take(order.argsort())
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(boundaries, offsets)), encoded.values
        )

    def _best_paths(self, words: Iterable[str]) -> Iterator[tuple]:
        """Yield the best path for each word as (last piece, backpointer, score, automaton state).

        The search resumes from the prefix shared with the previous word, so sorted input avoids most of the work.
        For very long words, paths further back than the maximum piece length are pruned.
        """
        transitions = self.moves
        failures = self.failures
        outputs = self.outputs
        vocab = self.model.ids
        is_unigram = not self.model.follows_merges
        is_valid_pair = self.merges.allows
        max_paths = 64 * self.longest
        paths, prev_word = [("", None, 0.0, 0)], ""
        for word in words:
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del paths[prefix_len + 1 :]
            state, prev_word = paths[-1][3], word
            for char in word[prefix_len:]:
                while state and char not in transitions[state]:
                    state = failures[state]
                state = transitions[state].get(char, 0)
                output = (
                    outputs[state]
                    if char in vocab
                    else (char, 1, self.unknown_score, outputs[state])
                )
                best_path = _NO_PATH
                while output:
                    piece, length, score, output = output
                    prev_path = paths[-length]
                    score += prev_path[2]
                    if score > best_path[2] and (
                        is_unigram or is_valid_pair(prev_path[0], piece)
                    ):
                        best_path = piece, prev_path, score, state
                paths.append(best_path)
                if len(paths) > max_paths:
                    del paths[1 : -self.longest]
                    prev_word = ""
            yield paths[-1]

    def _ids_of(self, path: tuple) -> list[int]:
        model, reversed_ids = self.model, []
        piece, prev_path, _, _ = path
        while prev_path:
            if piece in model.ids:
                reversed_ids.append(model.ids[piece])
            elif model.byte_ids:
                reversed_ids += [
                    model.byte_ids[byte] for byte in reversed(piece.encode())
                ]
            elif reversed_ids[-1:] != [model.unknown_id]:
                reversed_ids.append(model.unknown_id)
            piece, prev_path, _, _ = prev_path
        return reversed_ids[::-1]


class _MergeRule:
    """Checks which pieces can be adjacent under BPE, which applies the best merge first (leftmost on ties)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.histories = {}
        self.answers = {}
        self.n_answers = 0

    def allows(self, left: str, right: str) -> bool:
        """Return whether BPE splits ``left + right`` into these two pieces. ``left`` is empty at a word's start."""
        try:
            return self.answers[left][right]
        except KeyError:
            self.n_answers += 1
            if self.n_answers % _PAIR_CACHE_SIZE == 0:
                self.answers.clear()
            is_valid = self.answers.setdefault(left, {})[right] = self._stay_apart(
                left, right
            )
            return is_valid

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in order and check that no merge across their boundary takes priority."""
        right_history = self._history(right)
        if not left or right_history[-1][1] != right:
            return right_history[-1][1] == right
        left_history = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[left_idx],
                right_history[right_idx],
            )
            if left_score < self.scores.get(tail + head, -math.inf) >= right_score:
                return False
            if left_score < right_score:
                right_idx += 1
            elif left_score > -math.inf:
                left_idx += 1
            else:
                return True

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE merge step of a piece."""
        if piece not in self.histories:
            symbols, steps = list(piece), []
            while not steps or steps[-1][0] > -math.inf:
                scores = [
                    self.scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ] or [-math.inf]
                best_idx = scores.index(max(scores))
                steps.append((scores[best_idx], symbols[0], symbols[-1]))
                symbols[best_idx : best_idx + 2] = [
                    "".join(symbols[best_idx : best_idx + 2])
                ]
            self.histories[piece] = steps
        return self.histories[piece]


def _build_aho_corasick(
    scores: dict[str, float],
) -> tuple[list[dict[str, int]], list[int], list[tuple | None]]:
    """Build per-state transitions, failure links and outputs of the form (piece, length, score, next shorter output)."""
    transitions, piece_by_state = [{}], {}
    for piece in scores:
        state = 0
        for char in piece:
            if char not in transitions[state]:
                transitions[state][char] = len(transitions)
                transitions.append({})
            state = transitions[state][char]
        piece_by_state[state] = piece

    failures = [0] * len(transitions)
    outputs = [None] * len(transitions)
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for char, state in transitions[parent].items():
            fallback = failures[parent]
            while fallback and char not in transitions[fallback]:
                fallback = failures[fallback]
            failures[state] = transitions[fallback].get(char, 0) if parent else 0
            suffix_output = outputs[failures[state]]
            piece = piece_by_state.get(state)
            outputs[state] = (
                (piece, len(piece), scores[piece], suffix_output)
                if piece
                else suffix_output
            )
            queue.append(state)
    return transitions, failures, outputs
