"""Fuzzy lexicon lookup by Levenshtein distance."""

from collections.abc import Callable, Mapping

# A term ending in this marker is a stem and matches with any suffix.
STEM_MARKER = "-"
_MAX_STATES = 50_000

Match = tuple[str, int]


class _State(dict):
    """A DFA state: the trie nodes reachable from the input so far, each with its minimum edit distance.

    The dict caches transitions, mapping a character to the next state, or to None if no term can still match.
    """

    def __init__(
        self, active_nodes: dict[int, int], match: Match | None, step: Callable
    ):
        super().__init__()
        self.active = active_nodes
        self.match = match
        self._step = step

    def __missing__(self, char: str) -> "_State | None":
        self[char] = next_state = self._step(self.active, char)
        return next_state


class FuzzyLexicon:
    """The product of a Levenshtein automaton and a trie of the terms, lazily converted to a DFA during lookups.

    Transitions are cached, so a lookup costs one step per character regardless of lexicon size, and most words are
    rejected after a few characters.
    """

    def __init__(self, max_edits: Mapping[str, int]):
        """Build the trie. `max_edits` maps each term to its maximum number of insertions, deletions and substitutions."""
        self._max_edits = max_edits
        self._children: list[dict[str, int]] = [{}]
        self._reach = [max(max_edits.values(), default=0)]
        self._terms: dict[int, str] = {}
        self._open_ends: set[int] = set()
        for term, edit_limit in max_edits.items():
            node = 0
            for char in [*term[:-1], ""] if term.endswith(STEM_MARKER) else term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._reach.append(0)
                self._reach[node] = max(self._reach[node], edit_limit)
            self._terms[node] = term
            if term.endswith(STEM_MARKER):
                self._open_ends.add(node)
        self._restart()

    def nearest(self, word: str) -> Match | None:
        """Return (term, distance) for the closest term within its edit limit, or None. Ties are broken alphabetically."""
        state = self._start
        for char in word:
            state = state[char]
            if state is None:
                return None
        return state.match

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        active_nodes: dict[int, int] = {}
        self._activate(active_nodes, 0, 0)
        self._start = self._state(active_nodes)

    def _step(self, active_nodes: dict[int, int], char: str) -> _State | None:
        if len(self._states) > _MAX_STATES:
            self._restart()
        next_nodes: dict[int, int] = {}
        for node, edits in active_nodes.items():
            self._activate(next_nodes, node, edits + (node not in self._open_ends))
            for expected_char, child in self._children[node].items():
                self._activate(next_nodes, child, edits + (expected_char != char))
        return self._state(next_nodes) if next_nodes else None

    def _activate(self, active_nodes: dict[int, int], node: int, edits: int) -> None:
        """Activate a node and the descendants reachable by deletions. A stem's final edge is empty and costs no edit."""
        if edits <= self._reach[node] and edits < active_nodes.get(node, edits + 1):
            active_nodes[node] = edits
            for char, child in self._children[node].items():
                self._activate(active_nodes, child, edits + len(char))

    def _state(self, active_nodes: dict[int, int]) -> _State:
        key = frozenset(active_nodes.items())
        if key not in self._states:
            candidates = [
                (edits, self._terms[node])
                for node, edits in active_nodes.items()
                if node in self._terms
            ]
            best = min(
                (
                    (edits, term)
                    for edits, term in candidates
                    if edits <= self._max_edits[term]
                ),
                default=None,
            )
            self._states[key] = _State(
                active_nodes, best and (best[1], best[0]), self._step
            )
        return self._states[key]
