"""Multi-phrase matching over a sequence of words, using an Aho-Corasick automaton."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import ahocorasick

PREFIX_WILDCARD = "*"


class Match(NamedTuple):
    """A matched phrase and its word offsets: ``start`` is inclusive and ``stop`` is exclusive."""

    phrase: str
    start: int
    stop: int


class PhraseFinder:
    """Matcher for phrases of words separated by single spaces. A trailing ``*`` prefix-matches the last word."""

    def __init__(self, phrases: Iterable[str]) -> None:
        self._phrases = sorted(set(phrases))

    def find(self, text: str) -> Iterator[Match]:
        """Yield all matches, including overlaps, ordered by end offset. Words must be separated by single spaces."""
        if not self._phrases:
            return
        padded = f" {text} "
        prev_end, word_count = 0, 0
        for end, phrase in self._automaton.iter(padded):
            word_count += padded.count(" ", prev_end, end)
            prev_end = end
            yield Match(phrase, word_count - 1 - phrase.count(" "), word_count)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in self._phrases:
            automaton.add_word(
                (
                    f" {phrase[:-1]}"
                    if phrase.endswith(PREFIX_WILDCARD)
                    else f" {phrase} "
                ),
                phrase,
            )
        automaton.make_automaton()
        return automaton
