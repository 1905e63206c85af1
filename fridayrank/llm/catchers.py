"""Online detection of periodic runs using catchers on dyadic blocks (based on Kosolobov, 2014).

A *square* is a word sequence repeated twice, and a *run* is a square extended in both directions
as far as its period holds. When a block of ``2**k`` words aligned to a multiple of ``2**k`` is
complete, a *catcher* is registered to detect squares centered on the block's end. The next block
of that size replaces it after twice the block length, so there is one catcher per block size.

Every run of at least three periods is detected: each position in its second period is the center
of a square, and one of those positions ends a block longer than half a period.
"""

from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class RunRule:
    """A run counts if it has at least ``min_words`` words and ``min_repeats`` whole periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")

    @property
    def smallest_block(self) -> int:
        """The smallest block size that needs a catcher.

        The centers of a run's squares span at least a third of ``min_words``, for any period.
        """
        return 1 << max(self.min_words // 3, 1).bit_length() - 1

    def counts(self, length: int, period: int) -> bool:
        return length >= max(self.min_words, self.min_repeats * period)


class Run(NamedTuple):
    """A run of ``length`` words starting at index ``start``, with minimal period ``period``."""

    start: int
    length: int
    period: int


@dataclass(slots=True)
class _Catcher:
    """Detects squares centered on ``middle``.

    ``left`` and ``right`` cache the mismatch positions from its longest failed comparison.
    """

    middle: int
    left: int
    right: int


class RunDetector:
    """Incremental run detector for one text. Accepts words in chunks and can be queried anytime."""

    def __init__(self, rule: RunRule = RunRule()):
        self._rule = rule
        self._words: list[Hashable] = []
        self._by_size: dict[int, _Catcher] = {}
        # Both halves of a square end with the same word, so catchers are indexed by that word.
        self._waiting: dict[Hashable, dict[int, _Catcher]] = {}
        # Period -> start index of the run that extends to the last word. Holds O(log n) entries.
        self._open: dict[int, int] = {}
        self._closed: list[Run] = []
        self.words_compared = 0

    def extend(self, new_words: Iterable[Hashable]) -> None:
        """Append words, updating the open runs and checking the catchers indexed by each word."""
        words = self._words
        catchers_by_word = self._waiting
        open_runs = self._open
        min_block_size = self._rule.smallest_block
        for num_words, word in enumerate(new_words, len(words) + 1):
            if open_runs:
                self._advance(word)
            words.append(word)
            if word in catchers_by_word:
                for catcher in catchers_by_word[word].values():
                    self._try_square(catcher, num_words - catcher.middle)
            if not num_words % min_block_size:
                self._post_catcher(num_words)

    def runs(self) -> list[Run]:
        """Return the runs detected so far, sorted by start index and then by period."""
        num_words = len(self._words)
        open_runs = (
            Run(start, num_words - start, period)
            for period, start in self._open.items()
        )
        qualifying_runs = [
            run for run in open_runs if self._rule.counts(run.length, run.period)
        ]
        return sorted(
            self._closed + qualifying_runs, key=lambda run: (run.start, run.period)
        )

    def _advance(self, word: Hashable) -> None:
        """Close the open runs that ``word`` does not extend."""
        for period in [period for period in self._open if self._words[-period] != word]:
            start = self._open.pop(period)
            if self._rule.counts(len(self._words) - start, period):
                self._closed.append(Run(start, len(self._words) - start, period))

    def _post_catcher(self, middle: int) -> None:
        """Register a catcher for the largest block ending at ``middle``, replacing the old one."""
        block_size = middle & -middle
        if old_catcher := self._by_size.get(block_size):
            trigger_word = self._words[old_catcher.middle - 1]
            del self._waiting[trigger_word][block_size]
            if not self._waiting[trigger_word]:
                del self._waiting[trigger_word]
        self._by_size[block_size] = catcher = _Catcher(middle, middle - 1, middle)
        self._waiting.setdefault(self._words[-1], {})[block_size] = catcher

    def _try_square(self, catcher: _Catcher, period: int) -> None:
        """Open a run if the text ends with a new square centered on the catcher."""
        words = self._words
        square_start = catcher.middle - period
        if square_start < 0:
            return
        for open_period, start in self._open.items():
            # Skip squares already covered by an open run with an equal or shorter period.
            if start <= square_start and open_period <= period:
                return
        # Check the cached mismatch first: in nearly periodic text it fails successive periods.
        for position in (catcher.left, catcher.right - period):
            if words[position] != words[position + period]:
                return
        start = catcher.middle
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        self.words_compared += catcher.middle - start
        if start <= square_start:
            self._open[period] = start
        elif start <= catcher.left:
            catcher.left, catcher.right = start - 1, start - 1 + period
