"""A word-level suffix automaton that tracks the first document containing each phrase."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import Self

# Separator between passages. It never equals a word, so matches cannot cross passage boundaries.
_BOUNDARY = b""


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the added passages (Blumer et al., 1985).

    Each state represents the phrases that share a set of end positions. It stores transitions by
    word (``edges``), a suffix ``link``, the length of its ``longest`` phrase, and the id of the
    first document containing its phrases (``first_doc``).
    """

    def __init__(self) -> None:
        self.edges: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        self.first_doc = [0]
        self.last = 0

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> Self:
        automaton = cls()
        vars(automaton).update(pickle.loads(serialized))
        return automaton

    def add(self, doc_id: int, words: Sequence[bytes]) -> None:
        """Add a passage. Passages must be added in ascending ``doc_id`` order."""
        edges = self.edges
        link = self.link
        longest = self.longest
        first_doc = self.first_doc
        last = self.last
        for word in (*words, _BOUNDARY):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            longest.append(longest[state] + 1)
            first_doc.append(doc_id)
            while (
                state >= 0 and (target := edges[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if longest[target] == longest[state] + 1:
                link[last] = target
                continue

            # Clone the target state, since its shorter phrases now have an extra end position.
            clone = len(edges)
            edges.append(edges[target].copy())
            link.append(link[target])
            longest.append(longest[state] + 1)
            first_doc.append(first_doc[target])
            link[target] = link[last] = clone
            while state >= 0 and edges[state][word] == target:
                edges[state][word] = clone
                state = link[state]
        self.last = last

    def matching_statistics(self, doc_id: int, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the longest match length ending at each word, among documents with a smaller id."""
        edges = self.edges
        link = self.link
        longest = self.longest
        first_doc = self.first_doc
        state = length = 0
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and first_doc[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = longest[state]
            yield length

    def repeated_spans(
        self, doc_id: int, words: Iterable[bytes], min_words: int
    ) -> list[list[int]]:
        """Return the maximal ``[start, end)`` spans covered by matches of ``min_words`` or more."""
        spans: list[list[int]] = []
        for end, length in enumerate(self.matching_statistics(doc_id, words), 1):
            if length < min_words:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans
