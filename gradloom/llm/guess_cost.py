"""Password strength estimation by the number of guesses an attacker needs, based on Wheeler, "zxcvbn" (2016).

The string is segmented into words, dates, repeats, keyboard walks and brute-force spans, whose guess counts multiply.
Dynamic programming finds the minimum-cost segmentation. Costs are log10 of the guess count.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Widely published common passwords, most frequent first.
COMMON_PASSWORDS = """
    123456 password 123456789 12345678 12345 qwerty abc123 111111 1234567 123123 iloveyou admin welcome monkey dragon
    letmein login princess sunshine master football baseball shadow superman trustno1 hunter freedom whatever starwars
    secret root toor guest default changeit summer winter spring autumn batman soccer hockey killer pepper cookie
""".split()

# Unshifted and shifted US keyboard rows, and leetspeak substitutions.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_LEET_TRANSLATION = str.maketrans("@43!10$57", "aaeiiosst")

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_GUESSES = {
    re.compile(rf"(?=({_YEAR}))"): 120,
    re.compile(rf"(?=({_YEAR}([-./_]?){_MONTH}\2{_DAY}))"): 365 * 120,
    re.compile(rf"(?=({_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|\d\d)))"): 365 * 120,
    re.compile(rf"(?=({_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|\d\d)))"): 365 * 120,
}

MAX_WORD_LENGTH = 24
_MAX_REPEAT_UNIT_LENGTH = 16

# An attacker must also guess which of the five patterns comes next.
_LOG10_PATTERN_PENALTY = math.log10(5)


class Segment(NamedTuple):
    """A matched span. ``pattern`` is one of ``common``, ``word``, ``date``, ``repeat``, ``walk`` or ``brute``."""

    start: int
    end: int
    pattern: str
    cost: float


class PasswordStrengthModel:
    """Estimates guess counts using the common passwords and a list of lowercase ``words``, most likely first."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked_words = dict.fromkeys(chain(COMMON_PASSWORDS, words))
        self._ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of ``value`` and a segmentation that achieves it, in linear time."""
        segments_by_end = defaultdict(list)
        for segment in self.matches(value):
            segments_by_end[segment.end].append(segment)
        costs, backpointers = [0.0], [None]
        brute_force = Segment(0, 0, "brute", 0.0)
        for end, character in enumerate(value, 1):
            # The best brute-force span ending here either extends the previous one or starts at this character.
            if costs[end - 1] < costs[brute_force.start] + brute_force.cost:
                brute_force = Segment(end - 1, end, "brute", 0.0)
            brute_force = brute_force._replace(
                end=end, cost=brute_force.cost + character_cost(character)
            )
            backpointers.append(
                min(
                    [*segments_by_end[end], brute_force],
                    key=lambda segment: costs[segment.start] + segment.cost,
                )
            )
            costs.append(
                costs[backpointers[-1].start]
                + backpointers[-1].cost
                + _LOG10_PATTERN_PENALTY
            )
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return max(costs[-1] - _LOG10_PATTERN_PENALTY, 0.0), segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all spans that match a pattern other than brute force."""
        return chain(
            self._words(value),
            self._repeats(value),
            _find_dates(value),
            _find_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        for start in range(len(value)):
            for end in range(start + 3, min(start + MAX_WORD_LENGTH, len(value)) + 1):
                token = value[start:end]
                lowercase = token.lower()
                for candidate in dict.fromkeys(
                    [lowercase, lowercase.translate(_LEET_TRANSLATION)]
                ):
                    if rank := self._ranks.get(candidate):
                        case_bits = (
                            1 if token.isupper() else sum(map(str.isupper, token))
                        )
                        variation_bits = case_bits + sum(
                            a != b for a, b in zip(lowercase, candidate)
                        )
                        pattern = "common" if rank <= len(COMMON_PASSWORDS) else "word"
                        yield Segment(
                            start, end, pattern, math.log10(rank << variation_bits)
                        )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in re.finditer(
            rf"(.{{1,{_MAX_REPEAT_UNIT_LENGTH}}}?)\1++", value, re.DOTALL
        ):
            unit_cost, _ = self.cheapest(match[1])
            yield Segment(
                *match.span(),
                "repeat",
                unit_cost + math.log10(len(match[0]) / len(match[1])),
            )


def character_cost(character: str) -> float:
    """Return log10 of the size of the character's class: digits, lowercase, mixed case, symbols or non-ASCII."""
    if not character.isascii():
        return 2.0
    return math.log10(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isupper() else 33
    )


def _find_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_GUESSES.items():
        for match in pattern.finditer(value):
            yield Segment(*match.span(1), "date", math.log10(guesses))


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys. The guess count grows with length and sixfold with each turn."""
    start, turns, direction = 0, 0, None
    for end in range(2, len(value) + 1):
        prev_pos = _KEY_POSITIONS.get(value[end - 2])
        curr_pos = _KEY_POSITIONS.get(value[end - 1])
        offset = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if offset not in _ADJACENT_KEY_OFFSETS:
            start, turns, direction = end - 1, 0, None
            continue
        turns = turns + (offset != direction)
        direction = offset
        if end - start >= 3:
            cost = math.log10(len(_KEY_POSITIONS) * (end - start)) + turns * math.log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            yield Segment(start, end, "walk", cost)
