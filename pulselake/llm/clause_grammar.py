"""A weighted finite-state grammar for scoring abusive clauses.

Five transducers process a clause as a sequence of tags. ``insult`` and ``threat`` together enumerate every way to
mark one word as the attack. ``target``, ``negation`` and ``reported_speech`` then weight that attack by its
context. They are composed into a single transducer, and a clause's weight is the sum over its accepting paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

# Input word tags, plus the ATTACK output tag that replaces the tag of the marked word.
(
    WORD,
    FILLER,
    COMMA,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATOR,
    REPORT,
    QUOTE,
    ATTACK,
) = range(11)

# Maximum number of plain words between an attack and a context word that affects its weight.
CONTEXT_WORDS = 3
NO_INTENT_WEIGHT = 0.05
TARGETED_WEIGHT = 3.0
NEGATED_WEIGHT = 0.02
REPORTED_WEIGHT = 0.1

Arcs = Iterator[tuple[int, Hashable, float]]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``arcs(state, tag)`` yields (output tag, next state, weight) for each transition."""

    start: Hashable
    arcs: Callable[[Hashable, int], Arcs]
    accepts: Callable[[Hashable], bool] = lambda _state: True


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second`` and multiplying their weights."""

    def composed_arcs(state: tuple, tag: int) -> Arcs:
        for intermediate_tag, first_state, first_weight in first.arcs(state[0], tag):
            for output_tag, second_state, second_weight in second.arcs(
                state[1], intermediate_tag
            ):
                yield output_tag, (
                    first_state,
                    second_state,
                ), first_weight * second_weight

    return Transducer(
        (first.start, second.start),
        composed_arcs,
        lambda state: first.accepts(state[0]) and second.accepts(state[1]),
    )


def _decay_scope(scope: int, tag: int) -> int:
    """Return a context word's remaining scope after ``tag``. Only ``WORD`` tags decrement it."""
    return max(scope - (tag == WORD), 0)


def _insult_arcs(marked: bool, tag: int) -> Arcs:
    """Optionally mark one insult as the attack."""
    yield tag, marked, 1.0
    if tag == INSULT and not marked:
        yield ATTACK, True, 1.0


def _threat_arcs(intent: int | None, tag: int) -> Arcs:
    """Optionally mark a violent verb as the attack instead, at full weight only within an intent word's scope.

    ``intent`` is the remaining scope, or None once an attack has been marked.
    """
    if intent is None:
        if tag != ATTACK:
            yield tag, None, 1.0
        return
    yield tag, (
        None
        if tag == ATTACK
        else CONTEXT_WORDS + 1 if tag == INTENT else _decay_scope(intent, tag)
    ), 1.0
    if tag == VIOLENCE:
        yield ATTACK, None, 1.0 if intent else NO_INTENT_WEIGHT


def _target_arcs(state: tuple[bool, int], tag: int) -> Arcs:
    """Boost the weight once if a target appears within the context window before or after the attack."""
    seen_attack, scope = state
    if scope and tag == (TARGET if seen_attack else ATTACK):
        yield tag, (True, 0), TARGETED_WEIGHT
    elif tag == ATTACK or tag == TARGET and not seen_attack:
        yield tag, (tag == ATTACK, CONTEXT_WORDS + 1), 1.0
    else:
        yield tag, (seen_attack, _decay_scope(scope, tag)), 1.0


def _negation_arcs(negated: bool, tag: int) -> Arcs:
    """Down-weight an attack that follows a negator, unless a plain word or comma separates them."""
    weight = NEGATED_WEIGHT if negated and tag == ATTACK else 1.0
    yield tag, tag == NEGATOR or negated and tag not in (WORD, COMMA), weight


def _reported_speech_arcs(state: tuple[bool, bool], tag: int) -> Arcs:
    """Down-weight an attack inside quotation marks or after a reporting verb as reported speech."""
    in_quote, is_reported = state
    weight = REPORTED_WEIGHT if tag == ATTACK and (in_quote or is_reported) else 1.0
    yield tag, (in_quote != (tag == QUOTE), is_reported or tag == REPORT), weight


CASCADE = {
    "insult": Transducer(False, _insult_arcs),
    "threat": Transducer(0, _threat_arcs, lambda intent: intent is None),
    "target": Transducer((False, 0), _target_arcs),
    "negation": Transducer(False, _negation_arcs),
    "reported_speech": Transducer((False, False), _reported_speech_arcs),
}


class ClauseTransducer:
    """The composition of ``cascade``, compiled into a transition table over its reachable states."""

    def __init__(self, cascade: Iterable[Transducer]) -> None:
        composed = reduce(compose, cascade)
        states, self._arcs = [composed.start], []
        for state in states:
            outgoing = [list(composed.arcs(state, tag)) for tag in range(ATTACK)]
            states += dict.fromkeys(
                dest for arcs in outgoing for _, dest, _ in arcs if dest not in states
            )
            self._arcs.append(
                [
                    [
                        (tag == ATTACK, states.index(dest), weight)
                        for tag, dest, weight in arcs
                    ]
                    for arcs in outgoing
                ]
            )
        self._accepting = [composed.accepts(state) for state in states]

    def weigh(self, tags: Iterable[int], strengths: Iterable[float]) -> float:
        """Score a clause with the forward algorithm. A word's strength scales paths that mark it as the attack."""
        state_weights = {0: 1.0}
        for tag, strength in zip(tags, strengths, strict=True):
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for is_attack, next_state, weight in self._arcs[state][tag]:
                    next_weights[next_state] += (
                        state_weight * weight * (strength if is_attack else 1.0)
                    )
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if self._accepting[state]
        )
