"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers over word classes are composed into one. The first two tag a word as the
clause's insult or threat, the next two down-weight negation and reported speech, and the last
checks for a target. Weights multiply along a path, and the highest-weight path gives the score.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, auto
from functools import cache, reduce


class Symbol(IntEnum):
    """Input word classes, plus the two abuse tags that the grammar emits."""

    WORD = auto()
    INSULT = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    SELF = auto()
    NEGATION = auto()
    SAYING = auto()
    QUOTE = auto()
    PAUSE = auto()
    INSULTING = auto()
    THREATENING = auto()


_ABUSE_SYMBOLS = (Symbol.INSULTING, Symbol.THREATENING)

SELF_DIRECTED_WEIGHT = 0.4
NEGATION_WEIGHT = 0.2
REPORTED_SPEECH_WEIGHT = 0.3
UNTARGETED_WEIGHTS = {Symbol.INSULTING: 0.9, Symbol.THREATENING: 0.3}

# A transition: (output symbol, weight, next state).
Arc = tuple[Symbol, float, Hashable]


class Transducer:
    """A weighted transducer with an arc table for every state reachable from ``start`` via ``step``."""

    def __init__(
        self,
        step: Callable[[Hashable, Symbol], Iterable[Arc]],
        start: Hashable = 0,
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ):
        self.start = start
        self.arcs = {}
        pending = [start]
        while pending:
            if (state := pending.pop()) not in self.arcs:
                self.arcs[state] = {
                    symbol: list(step(state, symbol)) for symbol in Symbol
                }
                pending.extend(
                    arc[2] for arcs in self.arcs[state].values() for arc in arcs
                )
        self.finals = set(filter(is_final, self.arcs))

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(state: tuple, symbol: Symbol) -> Iterator[Arc]:
            for intermediate, weight, next_state in self.arcs[state[0]][symbol]:
                for output, other_weight, other_next_state in other.arcs[state[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (next_state, other_next_state)

        def is_final(state: tuple) -> bool:
            return state[0] in self.finals and state[1] in other.finals

        return Transducer(step, (self.start, other.start), is_final)

    def best_weight(self, words: Iterable[tuple[Symbol, float]]) -> float:
        """Return the best accepting path's weight, including the tagged word's strength, or 0 if none."""
        state_weights = {self.start: 1.0}
        for symbol, strength in words:
            next_weights: dict[Hashable, float] = {}
            for state, path_weight in state_weights.items():
                for output, arc_weight, next_state in self.arcs[state][symbol]:
                    weight = (
                        path_weight
                        * arc_weight
                        * (strength if output in _ABUSE_SYMBOLS else 1.0)
                    )
                    next_weights[next_state] = max(
                        weight, next_weights.get(next_state, 0.0)
                    )
            state_weights = next_weights
        return max(
            (state_weights[state] for state in state_weights.keys() & self.finals),
            default=0.0,
        )


def _remaining_scope(
    remaining: int, symbol: Symbol, trigger: Symbol, scope_size: int
) -> int:
    """Return the number of words left in the scope of ``trigger``. A pause ends the scope."""
    if symbol == trigger:
        return scope_size
    return 0 if symbol == Symbol.PAUSE else max(remaining - 1, 0)


def _insult_arcs(about_self: int, symbol: Symbol) -> Iterator[Arc]:
    next_state = (
        0
        if symbol == Symbol.TARGET
        else _remaining_scope(about_self, symbol, Symbol.SELF, 3)
    )
    yield symbol, 1.0, next_state
    if symbol == Symbol.INSULT:
        yield Symbol.INSULTING, SELF_DIRECTED_WEIGHT if about_self else 1.0, next_state


def _threat_arcs(intended: int, symbol: Symbol) -> Iterator[Arc]:
    next_state = _remaining_scope(intended, symbol, Symbol.INTENT, 4)
    yield symbol, 1.0, next_state
    if symbol == Symbol.HARM and intended:
        yield Symbol.THREATENING, 1.0, next_state


def _negation_arcs(negated: int, symbol: Symbol) -> Iterator[Arc]:
    weight = NEGATION_WEIGHT if negated and symbol in _ABUSE_SYMBOLS else 1.0
    yield symbol, weight, _remaining_scope(negated, symbol, Symbol.NEGATION, 3)


def _reported_speech_arcs(voice: str, symbol: Symbol) -> Iterator[Arc]:
    if symbol == Symbol.QUOTE:
        yield symbol, 1.0, "own" if voice == "quoted" else "quoted"
    elif symbol == Symbol.SAYING and voice == "own":
        yield symbol, 1.0, "reported"
    else:
        yield symbol, (
            REPORTED_SPEECH_WEIGHT
            if voice != "own" and symbol in _ABUSE_SYMBOLS
            else 1.0
        ), voice


def _target_arcs(state: tuple[str, int], symbol: Symbol) -> Iterator[Arc]:
    """Accept exactly one abuse tag, at full weight if a target closely precedes or follows it."""
    phase, remaining = state
    if symbol in _ABUSE_SYMBOLS:
        if phase == "unmarked":
            yield symbol, 1.0 if remaining else UNTARGETED_WEIGHTS[symbol], (
                "marked",
                0,
            )
            yield symbol, 1.0, ("awaiting target", 2)
    elif phase == "unmarked":
        yield symbol, 1.0, (
            phase,
            _remaining_scope(remaining, symbol, Symbol.TARGET, 4),
        )
    elif phase == "marked" or symbol == Symbol.TARGET:
        yield symbol, 1.0, ("marked", 0)
    elif remaining:
        yield symbol, 1.0, (phase, remaining - 1)


@cache
def abuse_grammar() -> Transducer:
    """Build the composed grammar. Its best path weight is the probability that a clause is abusive."""
    cascade = (
        Transducer(_insult_arcs),
        Transducer(_threat_arcs),
        Transducer(_negation_arcs),
        Transducer(_reported_speech_arcs, "own"),
        Transducer(_target_arcs, ("unmarked", 0), lambda state: state[0] == "marked"),
    )
    return reduce(Transducer.then, cascade)
