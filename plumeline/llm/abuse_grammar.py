"""Abuse detection grammar, composed from small weighted transducers over word classes.

The insult and threat transducers may rewrite a word as an `ATTACK`. The target, negation and
reported-speech transducers then adjust the weight of each attack in their scope. An attack with a
negative total weight is never on the best path, so a non-abusive clause scores 0.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import cache, reduce

from plumeline.llm.transducers import Arc, Transducer

Symbol = IntEnum(
    "Symbol",
    """WORD FILLER PAUSE STOP METAPHOR SLIGHT INSULT INTENT URGE CHANCE HARM SPEAKER YOU YOUR
    YOURSELF THEM THING NEGATION REPORT COMPARISON ATTACK""",
    start=0,
)

# Built-in lexicon per word class: mostly English, with a few German, French and Spanish words.
# METAPHOR words are also ordinary nouns, and SLIGHT words can also describe objects. FILLER words
# don't count towards the scope length.
WORD_CLASSES = {
    Symbol.FILLER: """a absolute all am an are be being big bloody bunch complete completely damn
        ever fucking is just little quite re really s so such total totally truly utter utterly very
        was were bist ein eine ist seid sind es est un une êtes eres una""",
    Symbol.PAUSE: ", : but",
    Symbol.STOP: ". ! ? ;",
    Symbol.METAPHOR: "clown clowns filth garbage parasite pig trash vermin",
    Symbol.SLIGHT: """coward creep disgusting dumb filthy fool fools freak ignorant liar pathetic
        repulsive stupid ugly useless vile worthless dumm stupide tonto""",
    Symbol.INSULT: """asshole assholes bastard bastards bitch cretin dimwit dumbass idiot idiots
        imbecile jackass loser losers moron morons scum scumbag
        arschloch trottel abruti connard crétin imbécile estúpido gilipollas idiota imbécil""",
    Symbol.INTENT: "going gonna ll shall wanna want will would",
    Symbol.URGE: "go must should",
    Symbol.CHANCE: "can could may might",
    Symbol.HARM: "burn choke destroy hang hurt kill murder punch shoot stab strangle torture",
    Symbol.SPEAKER: "i we",
    Symbol.YOU: "u you dich toi tu vous",
    Symbol.YOUR: "your",
    Symbol.YOURSELF: "yourself yourselves",
    Symbol.THEM: "he her him she them they",
    Symbol.THING: "it that this which",
    Symbol.NEGATION: "hardly never no nobody nor not kein keine nicht jamais pas nunca",
    Symbol.REPORT: """alleged called calling claimed claims quoted reported said saying says shouted
        told wrote yelled sagte dit dijo""",
}

INSULT_WEIGHTS = {Symbol.METAPHOR: 1.0, Symbol.SLIGHT: 1.0, Symbol.INSULT: 1.5}
THREAT_WEIGHTS = {
    Symbol.YOU: 4.0,
    Symbol.YOUR: 4.0,
    Symbol.YOURSELF: 4.0,
    Symbol.THEM: 3.0,
}
TARGET_WEIGHTS = {
    Symbol.YOU: 2.5,
    Symbol.YOUR: 2.5,
    Symbol.YOURSELF: 2.5,
    Symbol.THEM: 1.5,
}
NEGATION_WEIGHT = -7.0
REPORTED_SPEECH_WEIGHT = -3.0

# Number of following words in the scope of a mood marker, target or negation.
SCOPE_WORDS = 2
# Maximum number of attacks in a quotation that a trailing attribution down-weights.
MAX_ATTRIBUTED_ATTACKS = 2

MOODS = (Symbol.INTENT, Symbol.URGE, Symbol.CHANCE)


@cache
def abuse_grammar() -> Transducer:
    """Build the transducer whose best-path weight for a clause plus `STOP` is its abuse score."""
    layers = [
        (None, _insult_arcs),
        (False, _impersonal_arcs),
        ((None, 0, False), _threat_arcs),
        ((0, 0.0), _target_arcs),
        (0, _negation_arcs),
        (None, _reported_speech_arcs),
        ((0, None), _attribution_arcs),
    ]
    return reduce(
        Transducer.compose, (Transducer.unfold(len(Symbol), *layer) for layer in layers)
    )


def _insult_arcs(state: None, symbol: int) -> Iterator[Arc]:
    """Optionally rewrite an insult ('idiot') as `ATTACK`, or a metaphor as `COMPARISON`."""
    yield symbol, 0.0, state
    if symbol in INSULT_WEIGHTS:
        output = Symbol.COMPARISON if symbol == Symbol.METAPHOR else Symbol.ATTACK
        yield output, INSULT_WEIGHTS[symbol], state


def _impersonal_arcs(after_thing: bool, symbol: int) -> Iterator[Arc]:
    """Treat `INTENT` after an impersonal subject ('this will ...') as a prediction (`CHANCE`)."""
    output = Symbol.CHANCE if after_thing and symbol == Symbol.INTENT else symbol
    yield output, 0.0, symbol == Symbol.THING or (
        after_thing and symbol == Symbol.FILLER
    )


def _threat_arcs(state: tuple[int | None, int, bool], symbol: int) -> Iterator[Arc]:
    """Match 'going to hurt you' and 'kill yourself', but not the warning 'you will hurt yourself'."""
    mood, scope, after_harm = state
    threat_moods = (
        (None, Symbol.URGE)
        if symbol == Symbol.YOURSELF
        else (Symbol.INTENT, Symbol.URGE)
    )
    if after_harm and symbol in THREAT_WEIGHTS and mood in threat_moods:
        yield Symbol.ATTACK, THREAT_WEIGHTS[symbol], (None, 0, False)
    if symbol in MOODS:
        yield Symbol.FILLER, 0.0, (symbol, SCOPE_WORDS, False)
    elif symbol == Symbol.HARM:
        yield Symbol.FILLER, 0.0, (mood, scope, True)
    else:
        scope = _remaining_scope(scope, symbol)
        yield symbol, 0.0, (mood if scope else None, scope, False)


def _target_arcs(state: tuple[int, float], symbol: int) -> Iterator[Arc]:
    """Up-weight attacks that target a person, e.g. 'you are such an ...'.

    A comparison must refer to the person directly: 'you pig', not 'your pig'.
    """
    scope, weight = state
    if symbol in TARGET_WEIGHTS:
        yield symbol, 0.0, (
            SCOPE_WORDS - (symbol == Symbol.YOUR),
            TARGET_WEIGHTS[symbol],
        )
        return
    is_targeted = symbol == Symbol.ATTACK or (
        symbol == Symbol.COMPARISON and scope == SCOPE_WORDS
    )
    output = Symbol.ATTACK if symbol == Symbol.COMPARISON else symbol
    scope = _remaining_scope(scope, symbol)
    yield output, weight * is_targeted, (scope, weight if scope else 0.0)


def _negation_arcs(scope: int, symbol: int) -> Iterator[Arc]:
    """Down-weight negated attacks, e.g. 'not an ...' or 'don't think you are ...'."""
    weight = NEGATION_WEIGHT if scope and symbol == Symbol.ATTACK else 0.0
    if symbol == Symbol.NEGATION:
        scope = SCOPE_WORDS
    elif symbol not in TARGET_WEIGHTS:
        scope = _remaining_scope(scope, symbol)
    yield symbol, weight, scope


def _reported_speech_arcs(voice: int | None, symbol: int) -> Iterator[Arc]:
    """Down-weight attacks from a reporting verb ('she said, ...') to the end of the clause.

    First-person reports ('I said') are excluded, since the words are still the speaker's own.
    """
    if voice == Symbol.REPORT:
        yield symbol, REPORTED_SPEECH_WEIGHT * (symbol == Symbol.ATTACK), voice
    elif symbol == Symbol.SPEAKER or (symbol == Symbol.REPORT and voice is None):
        yield symbol, 0.0, symbol
    else:
        yield symbol, 0.0, None


def _attribution_arcs(state: tuple[int, int | None], symbol: int) -> Iterator[Arc]:
    """Treat attacks before a trailing attribution ('..., she said.') as reported speech."""
    attack_count, stage = state
    weight = (
        attack_count * REPORTED_SPEECH_WEIGHT
        if (stage, symbol) == (Symbol.REPORT, Symbol.STOP)
        else 0.0
    )
    if symbol == Symbol.PAUSE and attack_count:
        stage = Symbol.PAUSE
    elif stage in (Symbol.PAUSE, Symbol.THEM) and symbol in (Symbol.THEM, Symbol.WORD):
        stage = Symbol.THEM
    else:
        stage = (
            Symbol.REPORT if (stage, symbol) == (Symbol.THEM, Symbol.REPORT) else None
        )
    yield symbol, weight, (
        min(attack_count + (symbol == Symbol.ATTACK), MAX_ATTRIBUTED_ATTACKS),
        stage,
    )


def _remaining_scope(scope: int, symbol: int) -> int:
    if symbol == Symbol.PAUSE:
        return 0
    return scope if symbol in (Symbol.FILLER, Symbol.NEGATION) else max(scope - 1, 0)
