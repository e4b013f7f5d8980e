"""A generalised suffix automaton (Blumer et al., 1987) that accepts every token substring of its templates."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """States are integers, with 0 as the initial state. Each represents substrings with the same end positions.

    For each state, ``lengths`` holds the length of its longest substring, ``links`` its suffix link,
    and ``places`` the (template index, end position) pairs at which its substrings occur.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        prefixes = []
        for template_index, tokens in enumerate(templates):
            state = 0
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefixes.append((state, (template_index, end)))
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, occurrence in prefixes:
            for suffix in self.suffix_states(state):
                self.places[suffix].append(occurrence)

    def suffix_states(self, state: int) -> Iterator[int]:
        """Yield ``state`` and each state along its suffix links, excluding the initial state."""
        while state > 0:
            yield state
            state = self.links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each token, if at least ``min_length`` long."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        vocabulary = self.moves[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self.moves[last_state]:
            return self._direct_successor(last_state, token)
        new_state = self._add({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._direct_successor(state, token)
        return new_state

    def _direct_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[Hashable, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
