"""Fuzzy matching of words against lexicon terms within a maximum edit distance."""

from __future__ import annotations

from collections.abc import Mapping

# A term ending in this marker is a stem, and matches any suffix at no edit cost.
STEM_MARKER = "-"

_MAX_STATES = 100_000


class _TrieNode:
    """A trie node. ``reach`` is the maximum edit distance allowed by any term in its subtree."""

    __slots__ = ("children", "reach", "term")

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.reach = 0
        self.term: str | None = None


class _AutomatonState:
    """The trie nodes reachable for an input prefix, with the minimum edit distance to each."""

    __slots__ = ("edits", "matches", "moves")

    def __init__(
        self, edits: dict[_TrieNode, int], matches: list[tuple[str, int]]
    ) -> None:
        self.edits = edits
        self.matches = matches
        self.moves: dict[str, _AutomatonState] = {}


class TermMatcher:
    """The intersection of a Levenshtein automaton with a trie of terms and their edit limits.

    A trie branch is pruned as soon as it exceeds its edit limit. The DFA is built lazily as words
    are matched, so a word costs one lookup per character until no branches remain.
    """

    def __init__(self, allowed_edits: Mapping[str, int]) -> None:
        self._allowed = allowed_edits
        self._root = _TrieNode()
        for term, max_edits in allowed_edits.items():
            path = [self._root]
            for character in term:
                path.append(path[-1].children.setdefault(character, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.reach = max(node.reach, max_edits)
        self._forget()

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Return (term, edit distance) for each term that ``word`` matches within its edit limit."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        state = self._start
        for character in word:
            if character not in state.moves:
                state.moves[character] = self._state_of(
                    _transitions(state.edits, character)
                )
            state = state.moves[character]
            if not state.edits:
                break
        return state.matches

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state_of([(self._root, 0)])

    def _state_of(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for the epsilon closure of ``frontier`` (deletions and stem markers)."""
        edits: dict[_TrieNode, int] = {}
        while frontier:
            node, cost = frontier.pop()
            if cost < edits.get(node, node.reach + 1):
                edits[node] = cost
                frontier += [
                    (child, cost + (label != STEM_MARKER))
                    for label, child in node.children.items()
                ]
        key = frozenset(edits.items())
        if key not in self._states:
            candidates = (
                (node.term, cost)
                for node, cost in edits.items()
                if node.term is not None
            )
            matches = sorted(
                (term, cost) for term, cost in candidates if cost <= self._allowed[term]
            )
            self._states[key] = _AutomatonState(edits, matches)
        return self._states[key]


def _transitions(
    edits: dict[_TrieNode, int], character: str
) -> list[tuple[_TrieNode, int]]:
    """Return (node, cost) pairs after consuming a character as an insertion, match or substitution."""
    frontier = []
    for node, cost in edits.items():
        in_suffix = node.term is not None and node.term.endswith(STEM_MARKER)
        frontier.append((node, cost + (not in_suffix)))
        frontier += [
            (child, cost + (label != character))
            for label, child in node.children.items()
        ]
    return frontier
