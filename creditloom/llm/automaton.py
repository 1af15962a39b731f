"""Compile regular expressions into a single minimal DFA over bytes.

Thompson's construction combines the patterns into an NFA, the subset construction converts it to a DFA, and
Moore's algorithm merges equivalent states. The result is two arrays that can be evaluated with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from re import _compiler, _parser

import numpy as np

from creditloom.llm.texts import factorize_rows

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 50_000

_LANE_BYTES = 256
_SINGLE_BYTE_OPCODES = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton (DFA) with start state 0.

    Attributes:
        moves: Transition table, indexed by state and byte.
        accepts: For each state, a bitmask of the patterns it accepts.
    """

    moves: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The input is split into lanes that run in lockstep, each from a speculative start state. A mispredicted
        lane is rerun only until it converges with its previous run, which takes a few bytes.
        """
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        transitions = self.moves.ravel()
        states = np.empty(lanes.shape, np.int32)
        state = start_states = np.zeros(lanes.shape[1], np.int32)
        for step in range(_LANE_BYTES):
            state = states[step] = transitions.take(state << 8 | lanes[step])
        while len(
            mispredicted := 1 + np.flatnonzero(start_states[1:] != states[-1, :-1])
        ):
            state = start_states[mispredicted] = states[-1, mispredicted - 1]
            for step in range(_LANE_BYTES):
                state = transitions.take(state << 8 | lanes[step, mispredicted])
                diverged = state != states[step, mispredicted]
                mispredicted = mispredicted[diverged]
                state = state[diverged]
                if not len(mispredicted):
                    break
                states[step, mispredicted] = state
        return states.T.ravel()[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``. ``data`` must end with a ``SEPARATOR``."""
        transitions = self.moves.data
        accepts = self.accepts.data
        dead_state = int(self.moves[0, SEPARATOR])
        state, position, end = 0, start, start
        while (state := transitions[state, data[position]]) != dead_state:
            position += 1
            if accepts[state]:
                end = position
        return end


class _NFA:
    """An NFA under construction, with byte transitions in ``steps`` and epsilon transitions in ``skips``."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.steps: list[tuple[int, list[bool], int]] = []
        self.skips: list[list[int]] = [[]]

    def state(self, *predecessors: int) -> int:
        """Add and return a new state with an epsilon transition from each of ``predecessors``."""
        for predecessor in predecessors:
            self.skips[predecessor].append(len(self.skips))
        self.skips.append([])
        return len(self.skips) - 1

    def extend(self, state: int, pattern: _parser.SubPattern) -> int:
        """Append a parsed ``pattern`` at ``state`` and return its final state."""
        for opcode, operand in reversed(pattern) if self.backwards else pattern:
            if opcode in _SINGLE_BYTE_OPCODES:
                matches = _compiler.compile(
                    _parser.SubPattern(pattern.state, [(opcode, operand)])
                ).match
                byte_mask = [
                    byte != SEPARATOR and bool(matches(bytes([byte])))
                    for byte in range(256)
                ]
                self.steps.append((state, byte_mask, state := self.state()))
            elif opcode is _parser.BRANCH:
                state = self.state(
                    *[self.extend(self.state(state), branch) for branch in operand[1]]
                )
            elif opcode is _parser.SUBPATTERN and not any(operand[1:3]):
                state = self.extend(state, operand[3])
            elif opcode is _parser.MAX_REPEAT:
                state = self._repeat(state, *operand)
            else:
                raise ValueError(
                    f"an automaton can't express {opcode}: anchors, lookarounds, references, lazy repeats"
                )
        return state

    def _repeat(
        self, state: int, min_count: int, max_count: int, pattern: _parser.SubPattern
    ) -> int:
        for _ in range(min_count):
            state = self.extend(state, pattern)
        if max_count is _parser.MAXREPEAT:
            loop = self.state(state)
            self.skips[self.extend(loop, pattern)].append(loop)
            return self.state(loop)
        for _ in range(max_count - min_count):
            state = self.state(state, self.extend(state, pattern))
        return state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of ``states``."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)


def _nfa_to_dfa(nfa: _NFA, final_states: Sequence[int]) -> Automaton:
    # Group bytes into equivalence classes, so that only one representative per class needs to be evaluated.
    byte_masks = np.array([[False] * 256, *(mask for _, mask, _ in nfa.steps)])
    _, representatives, byte_classes = np.unique(
        byte_masks, axis=1, return_index=True, return_inverse=True
    )
    closure = cache(nfa.closure)
    subsets = [closure((0,))]
    state_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        edges = [edge for edge in nfa.steps if edge[0] in subset]
        for byte in representatives:
            next_subset = closure(
                tuple([target for _, mask, target in edges if mask[byte]])
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions.append(state_ids[next_subset])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; replace counted repeats by + or *"
            )
    accepts = [
        sum(1 << bit for bit, final in enumerate(final_states) if final in subset)
        for subset in subsets
    ]
    return Automaton(
        np.reshape(transitions, (len(subsets), -1))[:, byte_classes.ravel()],
        np.array(accepts, np.int64),
    )


def _minimise(dfa: Automaton) -> Automaton:
    # Groups are numbered in order of first occurrence, which keeps the start state at 0.
    groups = factorize_rows(dfa.accepts[:, None])
    while (
        refined := factorize_rows(np.c_[groups, groups[dfa.moves]])
    ).max() > groups.max():
        groups = refined
    _, representatives = np.unique(groups, return_index=True)
    return Automaton(
        np.ascontiguousarray(groups[dfa.moves[representatives]]),
        dfa.accepts[representatives],
    )


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile ``patterns`` (``re`` bytes syntax) into a minimal DFA that matches any of them, anchored at the start.

    If ``find_starts`` is set, the DFA scans the text in reverse instead and accepts wherever a match starts.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton holds at most {MAX_PATTERNS} patterns")
    parsed = [_parser.parse(pattern.encode()) for pattern in patterns]
    nfa = _NFA(find_starts)
    if any(pattern.getwidth()[0] == 0 for pattern in parsed):
        raise ValueError("a pattern must not match the empty text")
    if find_starts:
        nfa.steps.append((0, [True] * 256, 0))
    final_states = [nfa.extend(nfa.state(0), pattern) for pattern in parsed]
    return _minimise(_nfa_to_dfa(nfa, final_states))
