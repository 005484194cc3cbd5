"""A weighted finite-state grammar for detecting abusive clauses.

    (insult | threat) o negation o reported speech o target

The first transducer tags one word of a clause as abuse. The others pass their input through and
add a cost if the abuse is negated, reported or untargeted, so a word's score depends on its
context. Each abusive word has its own path, which contributes to the clause's weight.
"""

import math
from collections.abc import Iterator

import ahocorasick
import regex

from cinetally.llm.transducers import REJECT_COST, Transducer, either

# Closed word classes: English, plus the most common German, French and Spanish equivalents.
TARGET_WORDS = frozenset(
    "you your yours yourself yourselves u he him she her they them "
    "du dich dir euch tu te toi vous tú usted eres".split()
)
NEGATORS = frozenset(
    "not never no nobody hardly nicht nie kein keine pas jamais nunca".split()
)
REPORTING_WORDS = frozenset(
    "said says told wrote writes called calls claimed claims quoted reported shouted according "
    "sagte nannte dit selon dijo según".split()
)
INTENT_WORDS = frozenset(
    "will ll shall gonna going should must go werde vais voy".split()
)
VIOLENT_VERBS = frozenset(
    "kill murder shoot stab strangle hurt beat punch burn hang destroy "
    "töten umbringen tuer frapper matar golpear".split()
)
SCOPE_DELIMITERS = frozenset(", : but however aber sondern mais pero sino".split())
QUOTES = frozenset('"“”„«»')

# Built-in insults that need no labeled data, and the probability that a targeted use is abusive.
KNOWN_INSULTS = (
    "asshole bastard bitch cretin dumbass fool idiot idiots imbecile jerk loser losers moron "
    "morons scum scumbag stupid arschloch dummkopf trottel abruti connard imbécile estúpido "
    "gilipollas idiota imbécil"
).split()
KNOWN_INSULT_WEIGHT = 0.9
THREAT_WEIGHT = 0.95

# Multipliers applied to a clause's weight in each context.
NEGATED, REPORTED, UNTARGETED = 0.1, 0.15, 0.6

# Number of tokens in the scope of a negator or intent word.
SCOPE_TOKENS = 3

# An insult lexicon entry is a whole word, or a stem of one of these lengths followed by "*".
STEM_LENGTHS = (4, 5, 6, 7)

# Cap clause weights just below 1 so they can be combined in log space.
MAX_WEIGHT = 1 - 1e-12

ABUSE, OTHER = "<abuse>", "<other>"
_KNOWN_WORDS = (
    TARGET_WORDS
    | NEGATORS
    | REPORTING_WORDS
    | INTENT_WORDS
    | VIOLENT_VERBS
    | SCOPE_DELIMITERS
    | QUOTES
)
_TOKEN = regex.compile(r'\w+|[,:"“”„«»]')
_WORD = regex.compile(r"\w+")

# A clause ends at a sentence boundary or semicolon, except inside a short quotation.
_CLAUSE = regex.compile(r'(?:[^.!?;\n"“„«]++|["“„«][^"“”»\n]{0,300}+["“”»]|["“„«])++')


def get_word_entries(word: str) -> list[str]:
    """Return the candidate lexicon entries for a word: the word itself and its wildcard stems."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def get_text_entries(text: str) -> set[str]:
    """Return the candidate lexicon entries for a text, skipping closed-class words."""
    words = set(_WORD.findall(_normalise(text))) - _KNOWN_WORDS
    return {entry for word in words for entry in get_word_entries(word)}


class Grammar:
    """The composed grammar for a lexicon that maps each insult to a weight between 0 and 1."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        abuse_transducer = _build_insult_transducer(insults).union(
            _build_threat_transducer()
        )
        self.transducer = (
            abuse_transducer.compose(_build_negation_transducer())
            .compose(_build_reported_speech_transducer())
            .compose(_build_target_transducer())
        )
        # Every accepted clause contains one of these entries, so a stem search is a cheap prefilter.
        self._abusive = VIOLENT_VERBS.union(insults)
        self.triggers = ahocorasick.Automaton()
        for entry in self._abusive:
            self.triggers.add_word(entry.removesuffix("*"), entry)
        self.triggers.make_automaton()

    def abusive_clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, weight) for each accepted clause, with offsets in code points."""
        if not any(self.triggers.iter(text.lower())):
            return
        for clause in _CLAUSE.finditer(text):
            clause_text = _normalise(clause.group())
            if any(self.triggers.iter(clause_text)):
                if weight := self._weigh(
                    list(map(self._symbol, _TOKEN.findall(clause_text)))
                ):
                    yield *clause.span(), weight

    def _weigh(self, symbols: list[str]) -> float:
        """Return the probability of abuse on any path, weighting paths relative to the best one."""
        if (
            self._abusive.isdisjoint(symbols)
            or (best_cost := self.transducer.cost(symbols)) == REJECT_COST
        ):
            return 0.0
        effective_paths = math.exp(best_cost - self.transducer.cost(symbols, either))
        return min(1 - (1 - math.exp(-best_cost)) ** effective_paths, MAX_WEIGHT)

    def _symbol(self, word: str) -> str:
        if word in _KNOWN_WORDS:
            return word
        if not any(self.triggers.iter(word)):
            return OTHER
        matches = [entry for entry in get_word_entries(word) if entry in self.insults]
        return max(matches, key=self.insults.get, default=OTHER)


def _normalise(text: str) -> str:
    return text.lower().replace("n't", " not").replace("n’t", " not")


def _build_insult_transducer(weights: dict[str, float]) -> Transducer:
    """Tag exactly one insult as abuse. The state tracks whether one has been tagged."""

    def arcs(tagged, symbol):
        yield symbol, 0.0, tagged
        if not tagged and symbol in weights:
            yield ABUSE, -math.log(weights[symbol]), True

    return Transducer([False], arcs, lambda tagged: 0.0 if tagged else REJECT_COST)


def _build_threat_transducer() -> Transducer:
    """Tag a violent verb as abuse if it follows an intent word and is adjacent to a target word."""
    awaiting_target, done = "waiting", "done"

    def arcs(state, symbol):
        if state == done or (state == awaiting_target and symbol in TARGET_WORDS):
            yield symbol, 0.0, done
        elif state != awaiting_target:
            scope, after_target = state
            next_scope = SCOPE_TOKENS if symbol in INTENT_WORDS else max(scope - 1, 0)
            yield symbol, 0.0, (next_scope, symbol in TARGET_WORDS)
            if scope and symbol in VIOLENT_VERBS:
                yield ABUSE, -math.log(THREAT_WEIGHT), (
                    done if after_target else awaiting_target
                )

    return Transducer(
        [(0, False)], arcs, lambda state: 0.0 if state == done else REJECT_COST
    )


def _build_negation_transducer() -> Transducer:
    """Down-weight negated abuse. The state is the number of tokens left in the negator's scope."""

    def arcs(scope, symbol):
        cost = -math.log(NEGATED) if scope and symbol == ABUSE else 0.0
        next_scope = 0 if symbol in SCOPE_DELIMITERS else max(scope - 1, 0)
        yield symbol, cost, SCOPE_TOKENS if symbol in NEGATORS else next_scope

    return Transducer([0], arcs)


def _build_reported_speech_transducer() -> Transducer:
    """Down-weight abuse that follows a reporting word or appears inside quotation marks."""

    def arcs(state, symbol):
        reported, quoted = state
        cost = -math.log(REPORTED) if symbol == ABUSE and (reported or quoted) else 0.0
        yield symbol, cost, (
            reported or symbol in REPORTING_WORDS,
            quoted != (symbol in QUOTES),
        )

    return Transducer([(False, False)], arcs)


def _build_target_transducer() -> Transducer:
    """Add a final cost to clauses that contain no target word."""

    def arcs(has_target, symbol):
        yield symbol, 0.0, has_target or symbol in TARGET_WORDS

    return Transducer(
        [False], arcs, lambda has_target: 0.0 if has_target else -math.log(UNTARGETED)
    )
