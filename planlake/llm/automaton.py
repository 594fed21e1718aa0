"""Compile multiple regular expressions into a single minimal DFA over bytes.

Patterns are parsed with Python's own regex parser, then converted to a transition table using
Thompson's construction, the subset construction and Moore's minimisation.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 2**16
LANE_BYTES = 1024


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton (DFA) over bytes.

    ``transitions[state, byte]`` is the next state, and ``accepts[state]`` is a bitmask of the
    patterns that the state accepts.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def states_along(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that advance together with one vectorised lookup per step.
        Each lane runs speculatively from the start state. Its leading states are then recomputed
        until they converge with the speculative run, after which the rest of the lane is correct.
        """
        lanes = (
            np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
        )
        speculative_states = np.empty(lanes.shape, np.uint16)
        state = self.start
        for step, column in enumerate(lanes):
            speculative_states[step] = state = self.transitions[state, column]
        states = speculative_states.T.ravel()[: len(data)]
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            for position in range(lane_start, len(data)):
                correct_state = self.transitions[states[position - 1], data[position]]
                if states[position] == correct_state:
                    break
                states[position] = correct_state
        return states

    def longest_match(self, data: memoryview, start: int) -> tuple[int, int]:
        """Return the end offset and accept mask of the first pattern's longest match at ``start``."""
        transitions = self.transitions.data
        accepts = self.accepts.data
        state = self.start
        dead_state = transitions[self.start, SEPARATOR]
        longest = (start, 0)
        for end, byte in enumerate(data[start:], start + 1):
            state = transitions[state, byte]
            if state == dead_state:
                break
            if accepts[state] & 1:
                longest = end, accepts[state]
        return longest


def compile_matcher(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that accepts when the bytes consumed so far match a pattern."""
    return _minimise_dfa(_nfa_to_dfa(_NFA(patterns, backwards=False), restart=False))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans a text in reverse and accepts wherever a match starts."""
    return _minimise_dfa(_nfa_to_dfa(_NFA(patterns, backwards=True), restart=True))


class _NFA:
    """An NFA built with Thompson's construction.

    State ``n`` accepts pattern ``n``. Every other state consumes a byte or has epsilon transitions.
    """

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"One automaton takes at most {MAX_PATTERNS} patterns")
        self.reads: dict[int, tuple[frozenset[int], int]] = {}
        self._forks: list[list[int]] = [[] for _ in patterns]
        self._backwards = backwards
        parsed = [_parser.parse(pattern.encode()) for pattern in patterns]
        if any(tree.getwidth()[0] == 0 for tree in parsed):
            raise ValueError("A pattern must not match the empty text")
        self.entries = [
            self._chain(tree, tree.state.flags, n) for n, tree in enumerate(parsed)
        ]

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        """Return the byte-consuming and accepting states in the epsilon closure of ``states``."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._forks[state]
        return frozenset(state for state in visited if not self._forks[state])

    def _new_state(self, *epsilon_targets: int) -> int:
        self._forks.append(list(epsilon_targets))
        return len(self._forks) - 1

    def _chain(self, nodes: Sequence, flags: int, target: int) -> int:
        for node in nodes if self._backwards else reversed(nodes):
            target = self._item(node, flags, target)
        return target

    def _item(self, node: tuple, flags: int, target: int) -> int:
        """Compile a parse node into an NFA fragment ending at ``target``; return its entry state."""
        match node:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _):
                node_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags
                )
                allowed = frozenset(
                    b"".join(node_regex.findall(bytes(range(SEPARATOR))))
                )
                self.reads[state := self._new_state()] = allowed, target
                return state
            case (_parser.BRANCH, (_, branches)):
                return self._new_state(
                    *(self._chain(branch, flags, target) for branch in branches)
                )
            case (_parser.SUBPATTERN, (_, add_flags, del_flags, body)):
                return self._chain(body, (flags | add_flags) & ~del_flags, target)
            case (_parser.MAX_REPEAT, (min_repeats, max_repeats, body)):
                entry = self._new_state(target)
                if max_repeats == _parser.MAXREPEAT:
                    self._forks[entry].append(self._chain(body, flags, entry))
                else:
                    for _ in range(max_repeats - min_repeats):
                        entry = self._new_state(self._chain(body, flags, entry), target)
                return self._chain(list(body) * min_repeats, flags, entry)
        raise ValueError(f"An automaton cannot express {node[0]}")


def _nfa_to_dfa(nfa: _NFA, restart: bool) -> Automaton:
    """Build a DFA by subset construction. With ``restart``, a match may start at any byte."""
    byte_sets = {allowed for allowed, _ in nfa.reads.values()}
    byte_classes: dict[tuple, list[int]] = {}
    for byte in range(256):
        byte_classes.setdefault(
            tuple(byte in allowed for allowed in byte_sets), []
        ).append(byte)

    initial = nfa.closure(nfa.entries)
    subsets = [initial]
    state_ids = {initial: 0}
    transitions = []
    for subset in subsets:
        edges = [nfa.reads[state] for state in subset if state in nfa.reads]
        transitions.append(np.empty(256, np.uint16))
        for byte_class in byte_classes.values():
            next_subset = nfa.closure(
                target for allowed, target in edges if byte_class[0] in allowed
            )
            if restart:
                next_subset |= initial
            if next_subset not in state_ids:
                if len(subsets) == MAX_STATES:
                    raise ValueError(
                        "The patterns need too many states; avoid counted repeats"
                    )
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions[-1][byte_class] = state_ids[next_subset]
    accepts = [
        sum(1 << n for n in subset if n < len(nfa.entries)) for subset in subsets
    ]
    return Automaton(np.array(transitions), np.array(accepts, np.int64), start=0)


def _minimise_dfa(dfa: Automaton) -> Automaton:
    """Minimise a DFA: partition states by accept mask, then refine by transitions until stable."""
    blocks, n_blocks = dfa.accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[dfa.transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_blocks:
            transitions = blocks[dfa.transitions[representatives]].astype(np.uint16)
            return Automaton(
                transitions, dfa.accepts[representatives], int(blocks[dfa.start])
            )
        n_blocks = len(representatives)
