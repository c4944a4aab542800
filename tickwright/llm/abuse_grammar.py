"""A weighted grammar for detecting abusive clauses, composed of five transducers.

A lexicon maps each word of a clause to a symbol. The *insult* and *threat* transducers rewrite
their patterns as a ``HIT``. The *target* transducer accepts exactly one hit, and weights it by
whether it targets someone. *Negation* and *reported speech* down-weight hits in their scope. So
"you idiot" scores higher than "what an idiot", which scores higher than "he called you an idiot".

An insult is listed as a word, or as a stem such as ``idiot-`` that covers its inflected forms.
"""

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, reduce
from itertools import compress, groupby
from operator import itemgetter
from typing import NamedTuple

from tickwright.llm.transducers import Arc, Automaton, Readings, Transducer

OTHER, INSULT, HARM = "other", "insult", "harm"
INTENSIFIER = "intensifier"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT, CONTRAST = "report", "contrast"
INSULT_HIT, THREAT_HIT = HITS = "insult hit", "threat hit"

# Vocabulary for each symbol, in English, German, French and Spanish. Insults are mostly learned.
WORDS_BY_CATEGORY = {
    HARM: """kill murder shoot stab strangle hurt punch destroy
        töten umbringen erschießen tuer frapper étrangler matar matarte mataré golpear""",
    INTENT: "will i'll we'll gonna going should werde werden vais allons voy vamos",
    INTENSIFIER: "such total complete utter absolute damn verdammter espèce sale maldito pedazo",
    TARGET: """you your you're yourself du dich dir dein deine euch
        tu toi te vous votre tú eres usted vosotros""",
    NEGATION: """not no never nobody don't doesn't didn't isn't aren't wasn't won't wouldn't
        nicht kein keine nie niemals ne pas jamais nunca jamás""",
    REPORT: """said says called calls wrote told claimed shouted quoted according
        sagte nannte schrieb dit traité écrit selon dijo llamó escribió según""",
    CONTRAST: "but yet aber sondern mais pero sino",
}
SEED_INSULTS = """
    idiot idiots moron imbecile cretin stupid dumb jerk loser scum bastard asshole bitch worthless
    dummkopf arschloch trottel imbécile crétin connard abruti idiota imbécil estúpido gilipollas
""".split()

_TOKEN_PATTERN = re.compile(r"""[^\W_]++(?:'[^\W_]++)?|[.!?;"“”„«»]""")
_CLAUSE_ENDS = set(".!?;")
_QUOTES = set('"“”„«»')
_DEFAULT_SYMBOL_WEIGHTS = [(OTHER, 1.0)]
# Number of words for which an intent, target or negation stays in scope.
_SCOPE_WORDS = 4
_PLAIN_INSULT, _HARM_WITHOUT_INTENT = 0.9, 0.5
_UNTARGETED_WEIGHTS = {INSULT_HIT: 0.7, THREAT_HIT: 0.02}
_NEGATED, _REPORTED = 0.05, 0.1
_MIN_STEM_LETTERS, _MAX_ENDING_LETTERS = 4, 4
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}+")
_stem_prefix = itemgetter(slice(_MIN_STEM_LETTERS))
_WORD_CACHE_SIZE = 2**17


def tokens_of(line: str) -> list[str]:
    """Tokenize a line into lowercase words, clause terminators and quotation marks."""
    return _TOKEN_PATTERN.findall(line.lower().replace("’", "'"))


def entries_of(word: str) -> list[str]:
    """Return the lexicon lookup keys for a word: the word itself and its candidate stems."""
    min_length = max(_MIN_STEM_LETTERS, len(word) - _MAX_ENDING_LETTERS)
    return [
        word,
        *(
            f"{word[:length]}-"
            for length in range(min_length, len(word))
            if word.isalpha()
        ),
    ]


def _deobfuscate(word: str) -> list[str]:
    """Return candidate spellings for a word like "1d10t" or "stuuupid". Numbers are not read as leetspeak."""
    decoded = word if word.isdigit() else word.translate(_LEETSPEAK_TABLE)
    if not _REPEATED_CHAR_PATTERN.search(decoded):
        return [decoded]
    return [
        _REPEATED_CHAR_PATTERN.sub(replacement, decoded)
        for replacement in (r"\1", r"\1\1")
    ]


def _spelling_key(word: str) -> str:
    """Normalize spelling variants to one key by decoding leetspeak and collapsing repeated letters."""
    return "".join(letter for letter, _ in groupby(word.translate(_LEETSPEAK_TABLE)))


def _insult_arcs(intensified: bool, symbol: str) -> Iterator[Arc]:
    """Give an insult full weight after an intensifier or another insult, and slightly less otherwise."""
    yield symbol, 1.0, symbol in (INTENSIFIER, INSULT)
    if symbol == INSULT:
        yield INSULT_HIT, 1.0 if intensified else _PLAIN_INSULT, True


def _threat_arcs(intent: int, symbol: str) -> Iterator[Arc]:
    """Give a harm word full weight only within the scope of an intent word."""
    yield symbol, 1.0, _SCOPE_WORDS if symbol == INTENT else max(intent - 1, 0)
    if symbol == HARM:
        yield THREAT_HIT, 1.0 if intent else _HARM_WITHOUT_INTENT, 0


def _target_arcs(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    """Match a hit with a nearby target.

    The state is a phase ("searching", a hit awaiting a target, or "aimed") and a scope countdown.
    """
    phase, remaining_scope = state
    if symbol in HITS:
        if phase == "searching":
            yield symbol, 1.0, (
                ("aimed", 0) if remaining_scope else (symbol, _SCOPE_WORDS)
            )
    elif symbol == TARGET and phase == "searching":
        yield symbol, 1.0, (phase, _SCOPE_WORDS)
    elif symbol == TARGET and remaining_scope:
        yield symbol, 1.0, ("aimed", 0)
    else:
        yield symbol, 1.0, (phase, max(remaining_scope - 1, 0))


def _target_final_weight(state: tuple[str, int]) -> float:
    return {"searching": 0.0, "aimed": 1.0, **_UNTARGETED_WEIGHTS}[state[0]]


def _negation_arcs(scope: int, symbol: str) -> Iterator[Arc]:
    """Down-weight hits in the few words after a negation. A contrast word like "but" ends the scope."""
    next_state = {NEGATION: _SCOPE_WORDS, CONTRAST: 0}.get(symbol, max(scope - 1, 0))
    yield symbol, _NEGATED if scope and symbol in HITS else 1.0, next_state


def _reported_speech_arcs(reported: bool, symbol: str) -> Iterator[Arc]:
    """Down-weight hits after a reporting verb or opening quote, until a contrast or closing quote."""
    next_state = {REPORT: True, CONTRAST: False}.get(symbol, reported)
    yield symbol, _REPORTED if reported and symbol in HITS else 1.0, next_state


CASCADE = (
    Transducer(False, _insult_arcs),
    Transducer(0, _threat_arcs),
    Transducer(("searching", 0), _target_arcs, _target_final_weight),
    Transducer(0, _negation_arcs),
    Transducer(False, _reported_speech_arcs),
)


class Match(NamedTuple):
    """A clause accepted by the grammar, as space-joined tokens, and the weight of its best parse."""

    weight: float
    clause: str


class AbuseGrammar:
    """The composed grammar, with a lexicon that maps each insult to a weight from 0 to 1."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self._automaton = Automaton(
            reduce(Transducer.compose, CASCADE), [OTHER, INSULT, *WORDS_BY_CATEGORY]
        )
        self._insults = insults
        self._symbols = {
            word: symbol
            for symbol, words in WORDS_BY_CATEGORY.items()
            for word in words.split()
        }
        self._symbols |= {"“": REPORT, "”": CONTRAST}
        spelling_keys = map(
            _spelling_key,
            map(_stem_prefix, [*insults, *WORDS_BY_CATEGORY[HARM].split()]),
        )
        known_prefixes = {
            key[: i + 1] for key in spelling_keys for i in range(len(key))
        }
        self._may_harm = lru_cache(_WORD_CACHE_SIZE)(
            lambda prefix: _spelling_key(prefix) in known_prefixes
        )
        self._harm_of = lru_cache(_WORD_CACHE_SIZE)(self._look_up)

    def scan(self, text: str) -> tuple[int, list[Match]]:
        """Return the text's total token count and its matches. Only clauses with a harmful word match."""
        n_tokens, matches = 0, []
        for tokens in map(tokens_of, text.split("\n")):
            n_tokens += len(tokens)
            # Prefilter by prefix: there are far fewer prefixes than words, and most rule out a match.
            candidates = compress(
                tokens, map(self._may_harm, map(_stem_prefix, tokens))
            )
            harmful_words = set(filter(self._harm_of, candidates))
            for clause in _split_clauses(tokens) if harmful_words else ():
                if not harmful_words.isdisjoint(clause):
                    weight = self._automaton.best_weight(map(self._readings, clause))
                    matches.append(Match(weight, " ".join(clause)))
        return n_tokens, matches

    def _look_up(self, word: str) -> float:
        """Return a word's weight as an insult or harm word, or zero if it is neither."""
        if word in self._symbols:
            return float(self._symbols[word] == HARM)
        matched_entries = self._insults.keys() & [
            *entries_of(word),
            *_deobfuscate(word),
        ]
        return max(map(self._insults.get, matched_entries), default=0.0)

    def _readings(self, word: str) -> Readings:
        if word in self._symbols:
            return [(self._symbols[word], 1.0)]
        weight = self._harm_of(word)
        return (
            [(INSULT, weight), *_DEFAULT_SYMBOL_WEIGHTS]
            if weight
            else _DEFAULT_SYMBOL_WEIGHTS
        )


def _split_clauses(tokens: list[str]) -> Iterator[list[str]]:
    """Split tokens into clauses, normalizing quotation marks and reopening quotes that span clauses."""
    clause, in_quote = [], False
    for token in tokens:
        if token in _CLAUSE_ENDS:
            yield clause
            clause = ["“"] if in_quote else []
        elif token in _QUOTES:
            in_quote = not in_quote
            clause.append("“" if in_quote else "”")
        else:
            clause.append(token)
    yield clause
