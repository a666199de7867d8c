"""A weighted grammar for scoring abusive clauses, composed of five transducers over word tags.

Each path through the insult and threat transducers retags one word in a clause as `ATTACK`. The
other three transducers adjust the weight of that attack based on its context.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from fleetgauge.llm.transducers import Arc, Transducer

TAGS = "word insult violence intent target negation speaker report quote pause attack".split()
(
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    SPEAKER,
    REPORT,
    QUOTE,
    PAUSE,
    ATTACK,
) = TAGS

# Lexicon for each tag, in English, French, German and Spanish. Training adds more insults.
VOCABULARY = {
    INSULT: """
        asshole bastard bitch clown cretin disgusting dumb idiot idiots imbecile jerk loser losers
        moron morons pathetic scum stupid trash vermin worthless
        abruti connard crétin imbécile ordure
        abschaum arschloch dummkopf trottel
        escoria estúpido idiota imbécil
    """,
    VIOLENCE: """
        beat choke hurt kill murder shoot stab strangle
        frapper tuer
        erschlage töte
        golpear matar
    """,
    INTENT: "gonna going i'll we'll will  vais  werde  voy",
    TARGET: """
        he her him she them they you you're your yourself
        toi tu vous
        dich dir du euch
        eres ti tú usted
    """,
    NEGATION: """
        ain't aren't don't isn't never no nobody not won't wouldn't
        jamais pas
        kein keine nicht nie
        nunca
    """,
    SPEAKER: "i we  j je  ich wir  yo",
    REPORT: """
        called claimed quoted reported said says told tweeted wrote
        dit traité
        nannte sagte schrieb
        dijo llamó
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but mais aber pero",
}

# Context window size for each tag, in words.
_TARGET_BEFORE = 5
_TARGET_AFTER = 2
_INTENT_REACH = 3
_NEGATION_REACH = 3
_SPEAKER_REACH = 2


@dataclass(frozen=True)
class GrammarWeights:
    """Base weights for insults and threats, and their context multipliers."""

    insult: float = 1.0
    threat: float = 0.5
    intended: float = 4.0
    targeted: float = 2.0
    negated: float = 0.1
    reported: float = 0.15


def build_abuse_grammar(weights: GrammarWeights = GrammarWeights()) -> Transducer:
    """Compose a transducer whose total weight for a clause is that clause's abuse score."""
    attack_transducer = _build_insult_transducer(weights).union(
        _build_threat_transducer(weights)
    )
    return (
        attack_transducer.then(_build_target_transducer(weights))
        .then(_build_negation_transducer(weights))
        .then(_build_reported_speech_transducer(weights))
    )


def _build_insult_transducer(weights: GrammarWeights) -> Transducer:
    def transition(matched: bool, tag: str) -> Iterable[Arc]:
        yield tag, 1.0, matched
        if tag == INSULT and not matched:
            yield ATTACK, weights.insult, True

    return Transducer.explore(TAGS, False, transition, bool)


def _build_threat_transducer(weights: GrammarWeights) -> Transducer:
    """Match a violent verb followed by a target, with a higher weight after an intent word."""

    def transition(state: tuple[str, int], tag: str) -> Iterable[Arc]:
        phase, window = state
        if phase == "before":
            yield tag, 1.0, (
                phase,
                _INTENT_REACH if tag == INTENT else max(window - 1, 0),
            )
            if tag == VIOLENCE:
                weight = weights.threat * (weights.intended if window else 1.0)
                yield ATTACK, weight, ("aiming", _TARGET_AFTER)
        elif phase == "done" or tag == TARGET:
            yield tag, 1.0, ("done", 0)
        elif window > 1:
            yield tag, 1.0, (phase, window - 1)

    return Transducer.explore(
        TAGS, ("before", 0), transition, lambda state: state[0] == "done"
    )


def _build_target_transducer(weights: GrammarWeights) -> Transducer:
    """Upweight an attack, at most once, if a target appears shortly before or just after it."""

    def transition(state: tuple[int, int], tag: str) -> Iterable[Arc]:
        target_window, attack_window = state
        if (tag == ATTACK and target_window) or (tag == TARGET and attack_window):
            yield tag, weights.targeted, (0, 0)
        elif tag == ATTACK:
            yield tag, 1.0, (0, _TARGET_AFTER)
        elif tag == TARGET:
            yield tag, 1.0, (_TARGET_BEFORE, 0)
        else:
            yield tag, 1.0, (max(target_window - 1, 0), max(attack_window - 1, 0))

    return Transducer.explore(TAGS, (0, 0), transition)


def _build_negation_transducer(weights: GrammarWeights) -> Transducer:
    """Downweight an attack shortly after a negation. A pause or second negation ends the scope."""

    def transition(window: int, tag: str) -> Iterable[Arc]:
        if tag in (NEGATION, PAUSE):
            yield tag, 1.0, _NEGATION_REACH if tag == NEGATION and not window else 0
        else:
            yield tag, weights.negated if tag == ATTACK and window else 1.0, max(
                window - 1, 0
            )

    return Transducer.explore(TAGS, 0, transition)


def _build_reported_speech_transducer(weights: GrammarWeights) -> Transducer:
    """Downweight an attack as reported speech if it is quoted or follows a reporting verb.

    Verbs whose subject is "I" or "we" are ignored, since the attack is then the author's own.
    """

    def transition(state: tuple[bool, bool, int], tag: str) -> Iterable[Arc]:
        in_quotes, is_reported, speaker_window = state
        weight = (
            weights.reported if tag == ATTACK and (in_quotes or is_reported) else 1.0
        )
        is_reported = is_reported or (tag == REPORT and not speaker_window)
        speaker_window = {
            SPEAKER: _SPEAKER_REACH,
            WORD: max(speaker_window - 1, 0),
        }.get(tag, 0)
        yield tag, weight, (in_quotes != (tag == QUOTE), is_reported, speaker_window)

    return Transducer.explore(TAGS, (False, False, 0), transition)
