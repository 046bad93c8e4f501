"""A SentencePiece model compiled into a cascade of weighted finite-state transducers.

``Normaliser`` normalises characters and spaces, ``Lexicon`` maps UTF-8 bytes to pieces or fallback
bytes, and ``MergeOrderAcceptor`` accepts the piece sequences that byte-pair encoding (BPE) can
produce. The cascade is composed with a batch of inputs, and each encoding is the shortest path in
the tropical semiring, i.e. the path with the minimum sum of weights.

Unigram scores are log probabilities, so the weights determine the path. BPE scores are merge
priorities that cannot be meaningfully summed, so ``MergeOrderAcceptor`` allows exactly one path.
"""

import math
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from yardbook.llm.arrays import spread
from yardbook.llm.character_map import CharacterMap

# SentencePiece's whitespace marker. This module uses a plain space internally.
SPACE_MARK = "▁"

PieceType = ModelProto.SentencePiece.Type

# Added to the maximum piece weight to get the cost of an unknown character, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0

# Number of slots (a prime) in the merge-order acceptor's arc cache.
_ARC_CACHE_SIZE = 2_000_003


class Lattice(NamedTuple):
    """Inputs composed with the lexicon: one arc per matched piece, sorted by start offset."""

    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray


class Normaliser:
    """Deterministic transducers that map characters, add a leading space and collapse spaces."""

    AT_START, IN_WORD, IN_GAP = range(3)

    def __init__(self, spec: NormalizerSpec):
        rules = spec.precompiled_charsmap
        prefix = int(spec.add_dummy_prefix)
        self._characters = CharacterMap(rules) if rules else None
        self._keeps_lone_prefix = prefix and not spec.remove_extra_whitespaces
        # Per state: spaces emitted before a non-space byte, spaces emitted for a space, and the
        # next state after a space.
        if spec.remove_extra_whitespaces:
            spaces = [(prefix, 0), (0, 0), (1, 0)]
            next_states = [self.AT_START, self.IN_GAP, self.IN_GAP]
        else:
            spaces = [(prefix, prefix + 1), (0, 1)]
            next_states = [self.IN_WORD, self.IN_WORD]
        self._spaces = np.array(spaces, np.uint8).ravel()
        self._after_space = np.array(next_states)

    def compose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Normalise each input and return the output bytes and offsets."""
        if not self._characters:
            return self._respaced(data, offsets)
        output, new_offsets = self._respaced(*self._characters.compose(data, offsets))
        if not self._keeps_lone_prefix:
            return output, new_offsets
        # A text whose characters are all deleted still gets its leading space.
        became_empty = (np.diff(new_offsets) == 0) & (np.diff(offsets) > 0)
        output = np.insert(output, new_offsets[:-1][became_empty], ord(" "))
        return output, new_offsets + np.r_[0, np.cumsum(became_empty)]

    def _respaced(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_space = data == ord(" ")
        states = np.full(len(data) + 1, self.IN_WORD, np.uint8)
        states[offsets] = self.AT_START
        # Repeated spaces are self-loops, so the state before a run determines the state after
        # each space in it.
        next_pos = np.flatnonzero(is_space & (states[1:] != self.AT_START)) + 1
        run_starts = np.maximum.accumulate(
            np.where(np.diff(next_pos, prepend=-1) > 1, next_pos - 1, 0)
        )
        states[next_pos] = self._after_space[states[run_starts]]

        emit_counts = self._spaces.take(2 * states[:-1] + is_space) + ~is_space
        changed = np.flatnonzero(emit_counts != 1)
        shifts = np.r_[0, np.cumsum(emit_counts[changed].astype(np.int64) - 1)]
        output = np.repeat(data, emit_counts)
        output[(changed + shifts[:-1])[emit_counts[changed] == 2]] = ord(" ")
        return output, offsets + shifts[np.searchsorted(changed, offsets)]


class Lexicon:
    """The Kleene closure of a piece trie, with fallback arcs for out-of-vocabulary characters."""

    def __init__(self, model: ModelProto):
        self.unknown_id = model.trainer_spec.unk_id
        self.weights = np.array([-entry.score for entry in model.pieces])
        self.weights[self.unknown_id] = self.weights.max() + _UNKNOWN_PENALTY
        self.spells_out = model.trainer_spec.byte_fallback
        self.byte_ids = np.zeros(256, np.int32)

        # Whether two bytes can be adjacent within an arc. Always true inside a UTF-8 character.
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        transitions, outputs = {}, {}
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == PieceType.BYTE:
                self.byte_ids[int(entry.piece[1:-1], 16)] = piece_id
            elif entry.type == PieceType.NORMAL:
                state = 0
                piece_bytes = entry.piece.replace(SPACE_MARK, " ").encode()
                for byte in piece_bytes:
                    state = transitions.setdefault(
                        state << 8 | byte, len(transitions) + 1
                    )
                for pair in zip(piece_bytes, piece_bytes[1:]):
                    self._joins[pair] = True
                outputs[state] = piece_id
        self._transitions = pd.Index(list(transitions))
        self._outputs = np.full(len(transitions) + 1, -1, np.int32)
        self._outputs[list(outputs)] = list(outputs.values())

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split points, including ``offsets``, that no arc crosses.

        The segments between them can be encoded independently.
        """
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._joins.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> Lattice:
        """Build the lattice by traversing the trie byte by byte from every input character."""
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        char_starts = np.flatnonzero((data & 0xC0 != 0x80) | ~is_interior[:-1]).astype(
            np.int32
        )
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_starts] = np.r_[char_starts, len(data)][1:]

        matches, is_piece = [], np.zeros(len(data), bool)
        pos = char_starts
        states = np.zeros(len(char_starts), np.int64)
        while len(pos):
            states = self._transitions.get_indexer(states << 8 | data[pos]) + 1
            pos, labels = pos + 1, self._outputs[states]
            accepting = np.flatnonzero(labels >= 0)
            ends = pos[accepting]
            starts = ends - (len(matches) + 1)
            matches.append((starts, ends, labels[accepting]))
            is_piece[starts[char_ends[starts] == ends]] = True
            active = np.flatnonzero((states > 0) & is_interior[pos])
            pos, states = pos[active], states[active]

        unknown = char_starts[~is_piece[char_starts]]
        matches.append(
            (unknown, char_ends[unknown], np.full_like(unknown, self.unknown_id))
        )
        starts, ends, labels = map(np.concatenate, zip(*matches))
        order = np.argsort(starts, kind="stable")
        return Lattice(starts[order], ends[order], labels[order])


class MergeOrderAcceptor:
    """An acceptor whose state is the last piece read (Berglund and van der Merwe, 2023).

    BPE produces a piece sequence if and only if it produces each adjacent pair from that pair's
    characters alone. One piece may therefore follow another if no merge across their boundary
    takes priority while both are being built. Arcs are computed lazily. The unknown token never
    merges and also serves as the start state.
    """

    def __init__(self, model: ModelProto):
        self._pieces = [
            p.piece if p.type == PieceType.NORMAL else "" for p in model.pieces
        ]
        self._priority = {
            p.piece: p.score for p in model.pieces if p.type == PieceType.NORMAL
        }
        self._stages = cache(self._merge_stages)
        self._known = np.full(_ARC_CACHE_SIZE, -1, np.int64)

    def accepts(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding label."""
        vocab_size = len(self._pieces)
        keys = states.astype(np.int64) * vocab_size + labels
        cached = self._known[keys % _ARC_CACHE_SIZE]
        misses = np.flatnonzero(cached >> 1 != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            entries = new_keys << 1 | [
                self._may_follow(*divmod(key, vocab_size)) for key in new_keys.tolist()
            ]
            self._known[new_keys % _ARC_CACHE_SIZE] = entries
            cached[misses] = entries[inverse]
        return cached & 1 == 1

    def _may_follow(self, state: int, label: int) -> bool:
        prev_piece = self._pieces[state]
        piece = self._pieces[label]
        left_stages = self._stages(prev_piece)
        right_stages = self._stages(piece)
        if not (left_stages and right_stages and prev_piece and piece):
            return bool(left_stages and right_stages)
        left_idx = right_idx = 0
        while True:
            _, last_symbol, left_priority = left_stages[left_idx]
            first_symbol, _, right_priority = right_stages[right_idx]
            cross_priority = self._priority.get(last_symbol + first_symbol)
            if (
                cross_priority is not None
                and cross_priority > left_priority
                and cross_priority >= right_priority
            ):
                return False
            if right_priority > left_priority:
                right_idx += 1
            elif left_priority > -math.inf:
                left_idx += 1
            else:
                return True

    def _merge_stages(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge priority) for each BPE step.

        The list is empty if merging cannot produce the piece.
        """
        symbols, stages = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._priority.get(a + b, -math.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                return []
            stages.append((symbols[0], symbols[-1], best_score))
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*stages, (piece, piece, -math.inf)]


def shortest_paths(
    lexicon: Lexicon,
    merge_order: MergeOrderAcceptor | None,
    data: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids on each input's shortest path, and their per-input offsets.

    Inputs must be non-empty. Every arc moves forward, so one relaxation pass in position order is
    enough. Each position needs only one acceptor state, because every prefix of an input has
    exactly one BPE encoding.
    """
    starts, ends, labels = lexicon.compose(data, offsets)
    arc_offsets = np.r_[0, np.cumsum(np.bincount(starts, minlength=len(data)))]
    distance = np.full(len(data) + 1, np.inf)
    backpointers = np.zeros(len(data) + 1, np.int64)

    lengths = np.diff(offsets)
    longest_first = offsets[np.argsort(-lengths)]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    for step, count in enumerate(active_counts.tolist()):
        pos = longest_first[:count] + step
        sources, local_idx = spread(arc_offsets[pos + 1] - arc_offsets[pos])
        arcs = arc_offsets[pos][sources] + local_idx
        arc_labels, targets = labels[arcs], ends[arcs]
        costs = lexicon.weights[arc_labels] + (distance[pos][sources] if step else 0.0)
        shorter = costs < distance[targets]
        if merge_order:
            states = (
                labels[backpointers[pos]]
                if step
                else np.full(count, lexicon.unknown_id)
            )
            shorter &= merge_order.accepts(states[sources], arc_labels)
        shorter = np.flatnonzero(shorter)
        distance[targets[shorter]], backpointers[targets[shorter]] = (
            costs[shorter],
            arcs[shorter],
        )

    on_path = np.zeros(len(labels), bool)
    pos = offsets[1:]
    input_starts = offsets[:-1]
    while len(pos):
        on_path[backpointers[pos]] = True
        pos = starts[backpointers[pos]]
        pos, input_starts = pos[pos > input_starts], input_starts[pos > input_starts]
    path = np.flatnonzero(on_path)

    ids = np.full(len(data), -1, np.int32)
    ids[starts[path]] = labels[path]
    unknown = path[labels[path] == lexicon.unknown_id]
    if lexicon.spells_out:
        arc_idx, local_idx = spread(ends[unknown] - starts[unknown])
        fallback_pos = starts[unknown][arc_idx] + local_idx
        ids[fallback_pos] = lexicon.byte_ids[data[fallback_pos]]
    token_pos = np.flatnonzero(ids >= 0)
    return ids[token_pos], np.searchsorted(token_pos, offsets)


def parse_model(content: bytes) -> ModelProto:
    """Parse a model file, rejecting models the cascade cannot encode as SentencePiece does."""
    model = ModelProto.FromString(content)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    special_types = {PieceType.USER_DEFINED, PieceType.UNUSED}
    unsupported = {
        "a word or character vocabulary": trainer.model_type > TrainerSpec.BPE,
        "trailing spaces": trainer.treat_whitespace_as_suffix,
        "unmarked spaces": not normaliser.escape_whitespaces,
        "user-defined or unused pieces": any(
            piece.type in special_types for piece in model.pieces
        ),
    }
    for feature, present in unsupported.items():
        if present:
            raise ValueError(f"SentencePiece models with {feature} are not supported.")
    return model
