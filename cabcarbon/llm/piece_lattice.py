"""The SentencePiece tokenization lattice, and max-plus algebra on its transfer matrices.

The state at a split point in a text is the piece that covers the character there. A chunk's
transfer matrix holds the best path score from each state at its start to each state at its end.

For a unigram model this is the Viterbi score. A BPE model is not defined by a best score, but a
sequence is a valid encoding if and only if every adjacent pair is unchanged when re-encoded on its
own. Allowing only those transitions leaves one path with a finite score, so the same algebra finds
the exact BPE encoding.
"""

import os
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cabcarbon.llm.blocks import offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"

# Protobuf fields that override a serialized model's settings when appended to it: an identity
# normalizer, and the BPE model type.
NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
TYPE_BPE = b"\x12\x02\x18\x02"

# The start and end offsets of a piece. An empty span is a forced boundary that no piece can cross.
Span = tuple[int, int]


class Lattice(NamedTuple):
    """A SentencePiece model with vocabulary lookups precomputed once for all tasks."""

    model: SentencePieceProcessor
    verbatim: SentencePieceProcessor
    is_bpe: bool
    scores: dict[str, float]
    joints: frozenset[str]
    longest: int
    splits_at_words: bool
    surfaces: pa.Array

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        proto = model.serialized_model_proto()
        ids = range(model.get_piece_size())
        if not any(map(model.is_byte, ids)):
            raise ValueError(
                "The model must have byte fallback, so that it can encode any text"
            )
        scores, surfaces = {}, []
        for piece_id in ids:
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(None)
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                scores[piece] = model.get_score(piece_id)
        char_pairs = frozenset(
            piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)
        )
        as_bpe = SentencePieceProcessor(model_proto=proto + TYPE_BPE)
        return cls(
            model=model,
            verbatim=SentencePieceProcessor(model_proto=proto + NO_NORMALIZATION),
            is_bpe=as_bpe.serialized_model_proto() == proto,
            scores=scores,
            joints=char_pairs,
            longest=max(map(len, scores)),
            splits_at_words=all(
                pair[0] == SPACE for pair in char_pairs if pair[1] == SPACE
            ),
            surfaces=pa.array(surfaces, pa.large_binary()),
        )

    def states(self, text: str, pos: int) -> list[Span]:
        """Return the spans of the pieces that could cover the character at ``pos``."""
        if self._is_forced(text, pos):
            return [(pos, pos)]
        starts = range(max(pos - self.longest + 1, 0), pos + 1)
        return [
            (start, end)
            for start in starts
            for end in self._ends(text, start)
            if end > pos
        ]

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """Compute a chunk's transfer matrix, up to a constant that does not affect the best path.

        All paths agree between the first and last forced boundary, so only the text before and
        after those boundaries needs to be searched.
        """
        entry_states = self.states(text, start)
        exit_states = self.states(text, end)
        positions = range(start, end + 1)
        first = next((pos for pos in positions if self._is_forced(text, pos)), None)
        if first is None:
            return self._best_paths(text, entry_states, exit_states)
        last = next(pos for pos in reversed(positions) if self._is_forced(text, pos))
        prefix_scores = self._best_paths(text, entry_states, [(first, first)])
        return prefix_scores + self._best_paths(text, [(last, last)], exit_states)

    def trace(self, segments: Sequence[str]) -> pa.Array:
        """Encode normalized text segments that are known to start and end on piece boundaries.

        No piece crosses the start of a word, so each distinct word is encoded only once.
        """
        texts = pa.array(segments, pa.large_string())
        bounds = offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(texts.buffers()[2], np.uint8)[: bounds[-1]]
        lead, *rest = SPACE.encode()
        spaces = np.flatnonzero((data == lead) & self.splits_at_words)
        spaces = spaces[(data[spaces + 1] == rest[0]) & (data[spaces + 2] == rest[1])]
        splits = np.sort(
            np.append(bounds, spaces[np.diff(spaces, prepend=0) != 3]), kind="stable"
        )
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), texts.buffers()[2]
        ).dictionary_encode()
        encoded = self.verbatim.encode(words.dictionary.to_pylist(), num_threads=1)
        ids = pa.array(encoded, pa.list_(pa.int32())).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(splits, bounds)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of piece ids into texts.

        Falls back to the model's decoder for blocks with special or invalid ids, or invalid UTF-8.
        """
        flat_ids = ids.flatten()
        try:
            pieces = self.surfaces.take(flat_ids)
            if pieces.null_count == 0:
                bounds = offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
                lists = pa.LargeListArray.from_arrays(
                    bounds, pieces, mask=ids.is_null()
                )
                texts = pc.binary_join(lists, pa.scalar(b"", pieces.type)).cast(
                    pa.string()
                )
                if self.model.normalize("a") == "a":
                    return texts
                return pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
        except (pa.ArrowInvalid, pa.ArrowIndexError):
            pass
        return pa.array([self._decode_any(row) for row in ids.to_pylist()], pa.string())

    def _decode_any(self, ids: list[int | None] | None) -> str | None:
        if ids is None:
            return None
        vocab_size = len(self.surfaces)
        unk_id = self.model.unk_id()
        valid_ids = [
            i if i is not None and 0 <= i < vocab_size else unk_id for i in ids
        ]
        return self.model.decode(valid_ids) if valid_ids else ""

    def _is_forced(self, text: str, pos: int) -> bool:
        return pos == 0 or text[pos - 1 : pos + 1] not in self.joints

    def _ends(self, text: str, start: int) -> list[int]:
        """Return end offsets of pieces at ``start``; byte fallback allows any single character."""
        ends = range(start + 1, min(start + self.longest, len(text)) + 1)
        return [
            end for end in ends if end == start + 1 or text[start:end] in self.scores
        ]

    def _may_follow(self, first: str, second: str) -> bool:
        """Check whether two pieces, either possibly empty, can be adjacent in an encoding."""

        def to_ids(piece: str) -> list[int]:
            in_vocab = piece in self.scores
            return (
                [self.model.piece_to_id(piece)]
                if in_vocab
                else self.verbatim.encode(piece)
            )

        return not self.is_bpe or self.verbatim.encode(first + second) == to_ids(
            first
        ) + to_ids(second)

    def _best_paths(
        self, text: str, sources: list[Span], targets: list[Span]
    ) -> np.ndarray:
        """Compute the best path score from each source (exclusive) to each target (inclusive)."""
        unreachable = np.full(len(sources), -np.inf)
        best = dict(
            zip(sources, np.where(np.eye(len(sources)), 0.0, -np.inf), strict=True)
        )
        ending_at, allowed = defaultdict(list), {}
        for (start, end), scores in best.items():
            ending_at[end].append((text[start:end], scores))

        def get_incoming_scores(start: int, piece: str) -> list[np.ndarray]:
            for prev, _ in ending_at[start]:
                if (prev, piece) not in allowed:
                    allowed[prev, piece] = self._may_follow(prev, piece)
            return [scores for prev, scores in ending_at[start] if allowed[prev, piece]]

        for start in range(min(ending_at), targets[-1][0] + 1):
            for end in self._ends(text, start) if ending_at[start] else ():
                piece = text[start:end]
                if incoming := get_incoming_scores(start, piece):
                    best[start, end] = np.maximum.reduce(incoming) + self.scores.get(
                        piece, 0.0
                    )
                    ending_at[end].append((piece, best[start, end]))
        for start, end in targets:
            if start == end:
                best[start, end] = np.maximum.reduce(
                    [unreachable, *get_incoming_scores(start, "")]
                )
        return np.stack([best.get(target, unreachable) for target in targets], axis=1)


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent chunks; this product is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at each split point, given the chunks' matrices in order.

    Adjacent matrices are combined in a tree reduction. During backtracking, the states at both ends
    of a pair determine the state between its two halves.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2], strict=False))
    outer = find_best_states(
        [max_plus_product(*pair) for pair in pairs] + list(matrices[2 * len(pairs) :])
    )
    states = []
    for i, (left, right) in enumerate(pairs):
        states += [outer[i], int(np.argmax(left[outer[i]] + right[:, outer[i + 1]]))]
    return states + outer[len(pairs) :]
