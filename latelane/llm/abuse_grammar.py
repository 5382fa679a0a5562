"""A grammar for detecting abusive clauses, composed of five finite-state transducers over word classes.

Two detect insults and threats. The other three weight each match by its context in the clause: whether it is
targeted, negated, or reported speech. For example, "you are an idiot" scores high, while "you are not an idiot"
and "she said you are an idiot" score low.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from latelane.llm.transducers import Arc, Transducer

# Common words of each class in English, German, French and Spanish. Additional insults are learned from labels.
WORD_CLASSES = {
    "insult": "asshole bastard bitch clown cretin disgusting dumb fool idiot idiots imbecile jerk loser losers moron "
    "morons pathetic scum scumbag stupid trash worthless "
    "abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile ordure estúpido idiota imbécil",
    "harm": "kill murder shoot stab strangle torture erschießen töten umbringen étrangler tuer apuñalar matar",
    "intent": "gonna going i'll shall we'll will werde werden allons vais vamos voy",
    "target": "you you're your yourself yourselves bist dich dir euch te toi tu vous eres usted",
    "speaker": "i we ich wir je nous yo nosotros",
    "negation": "aren't don't isn't never no nobody not wasn't weren't won't wouldn't "
    "kein keine nicht nie jamais pas nunca",
    "report": "alleged called calls claimed claims quoted reported said says shouted told wrote "
    "nannte sagt sagte schrieb dit écrit dice dijo escribió",
    "filler": "a an are at all be is really so such to very ein eine un une una",
    "quote": '" “ ” „ « »',
    "pause": ",",
}
# Words that begin a new clause within a sentence.
CONJUNCTIONS = "but however aber sondern mais pero sino".split()

# Priors before training: the log-odds each pattern adds to its clause, and the bias for a text with no matches.
PRIOR_WEIGHTS = {
    "insult": 4.0,
    "aimed insult": 2.5,
    "threat": 0.25,
    "announced threat": 1.0,
    "aimed threat": 5.5,
    "negated": -6.0,
    "reported": -4.0,
}
PRIOR_BIAS = -4.0

_ABUSE_CLASSES = ("insult", "threat")
_CLASSES = (*WORD_CLASSES, "word")
_SYMBOLS = (*_CLASSES, "threat")
# Maximum distance in words, excluding fillers, from a match to a target on either side, or from an intent to its verb.
_CONTEXT_WINDOW = 2


def _decrement_window(remaining: int, symbol: str) -> int:
    return (
        remaining
        if symbol in ("filler", "negation", "pause")
        else max(remaining - 1, 0)
    )


def _insult_arcs(state: None, symbol: str) -> Iterator[Arc]:
    yield Arc(symbol, state, ("insult",) if symbol == "insult" else ())


def _threat_arcs(intent: int, symbol: str) -> Iterator[Arc]:
    """Tag a harm verb as a threat, with higher severity after an intent marker such as "will" or "going to"."""
    if symbol == "harm":
        yield Arc("threat", 0, ("announced threat" if intent else "threat",))
    else:
        yield Arc(
            symbol,
            (
                _CONTEXT_WINDOW
                if symbol == "intent"
                else _decrement_window(intent, symbol)
            ),
        )


def _target_arcs(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
    """Tag a match as targeted if a target precedes it (`lookbehind`) or is required to follow it (`lookahead`)."""
    lookbehind, lookahead = state
    if symbol == "target":
        yield Arc(symbol, (_CONTEXT_WINDOW, 0))
    elif symbol in _ABUSE_CLASSES:
        targeted_features = (f"aimed {symbol}",)
        # In "you can kill the process" the target word is the subject, so a target preceding
        # a threat must be adjacent to the verb, as in "te tuer".
        if lookbehind >= (_CONTEXT_WINDOW if symbol == "threat" else 1):
            yield Arc(symbol, state, targeted_features)
        else:
            yield Arc(symbol, state)
            yield Arc(symbol, (lookbehind, _CONTEXT_WINDOW), targeted_features)
    elif not lookahead or _decrement_window(lookahead, symbol):
        yield Arc(
            symbol,
            (
                _decrement_window(lookbehind, symbol),
                _decrement_window(lookahead, symbol),
            ),
        )


def _negation_arcs(denying: bool, symbol: str) -> Iterator[Arc]:
    """Tag negated matches. Negation scope spans fillers, intents, targets and matches, and ends at any other word."""
    in_scope = (
        symbol == "negation"
        or denying
        and symbol in ("filler", "intent", "target", *_ABUSE_CLASSES)
    )
    yield Arc(
        symbol, in_scope, ("negated",) if denying and symbol in _ABUSE_CLASSES else ()
    )


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Tag matches as reported speech inside quotes or after a reporting verb whose subject is not the speaker."""
    if symbol == "quote":
        yield Arc(symbol, "own" if voice == "quoted" else "quoted")
    elif voice in ("quoted", "reported"):
        yield Arc(symbol, voice, ("reported",) if symbol in _ABUSE_CLASSES else ())
    elif symbol == "report" and voice == "own":
        yield Arc(symbol, "reported")
    else:
        yield Arc(symbol, "speaker" if symbol == "speaker" else "own")


def compose_grammar() -> Transducer:
    """Build the transducer that consumes one clause's word classes. Unclassified words use the class "word"."""
    stages = [
        Transducer.explore(_CLASSES, None, _insult_arcs),
        Transducer.explore(_SYMBOLS, 0, _threat_arcs),
        Transducer.explore(_SYMBOLS, (0, 0), _target_arcs, lambda state: not state[1]),
        Transducer.explore(_SYMBOLS, False, _negation_arcs),
        Transducer.explore(_SYMBOLS, "own", _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, stages)
