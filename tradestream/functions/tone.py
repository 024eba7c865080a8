"""Rule sets that compute a sentiment score between -1 and 1 from a text's lexicon entries.

The rules and their constants follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model
for Sentiment Analysis of Social Media Text" (ICWSM 2014).
"""

import json
import re
import zlib
from collections.abc import Callable, Collection, Mapping
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradestream.functions.arrays import array_sum, let
from tradestream.functions.numbers import EPSILON
from tradestream.functions.text import lowercase_tokens, count_occurrences, words

# Published VADER constants.
NORMALISER = 15
CAPITALS_BOOST = 0.733
DEGREE_BOOST = 0.293
DEGREE_BY_DISTANCE = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
EMPHATIC_FACTOR = 1.25
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96

# Built-in vocabulary for FULL_RULES. A lexicon's own entries take precedence.
# An emoticon has eyes, an optional nose and a mouth, which sets its valence unless overridden.
EYES, NOSES = ":;=", ("", "-", "^")
MOUTH_VALENCES = {
    ")": 2.0,
    "]": 2.0,
    "d": 2.3,
    "p": 1.0,
    "|": -0.4,
    "/": -1.4,
    "[": -1.9,
    "(": -1.9,
}
EMOTICONS = {
    **{
        eyes + nose + mouth: MOUTH_VALENCES[mouth]
        for eyes, nose, mouth in product(EYES, NOSES, MOUTH_VALENCES)
    },
    ":-)": 1.3,
    ";)": 0.9,
    "(:": 2.0,
    "^_^": 2.0,
    "<3": 1.9,
    ":-(": -1.5,
    ":'(": -2.2,
    "):": -1.9,
    ">:(": -2.7,
    "</3": -3.0,
}
IDIOMS = {
    "back handed": -2.0,
    "bad ass": 1.5,
    "badass": 1.5,
    "beating heart": 3.1,
    "blow smoke": -2.0,
    "blowing smoke": -2.0,
    "break a leg": 2.0,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "cooking with gas": 2.0,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "in the black": 2.0,
    "in the red": -2.0,
    "kiss of death": -1.5,
    "on the ball": 2.0,
    "the bomb": 3.0,
    "to die for": 3.0,
    "under the weather": -2.0,
    "upper hand": 1.0,
    "yeah right": -2.0,
}
MODIFIERS = {
    "booster": (
        "absolutely, amazingly, awfully, completely, considerable, considerably, decidedly, "
        "deeply, effing, enormous, enormously, entirely, especially, exceptional, exceptionally, "
        "extreme, extremely, fabulously, flipping, fricking, frigging, fully, greatly, hella, "
        "highly, hugely, incredible, incredibly, intensely, major, majorly, more, most, "
        "particularly, purely, quite, really, remarkably, so, substantially, thoroughly, total, "
        "totally, tremendous, tremendously, uber, unbelievably, unusually, utter, utterly, very"
    ),
    "dampener": (
        "almost, barely, hardly, just enough, kind of, kind-of, kinda, kindof, less, little, "
        "marginal, marginally, occasional, occasionally, partly, scarce, scarcely, slight, "
        "slightly, somewhat, sort of, sort-of, sorta, sortof"
    ),
    # Any word ending in "n't" is also a negation.
    "negation": (
        "cannot, despite, neither, never, no, none, nope, nor, not, nothing, nowhere, rarely, "
        "seldom, uh-uh, uhuh, without, aint, arent, cant, couldnt, darent, didnt, doesnt, dont, "
        "hadnt, hasnt, havent, isnt, mightnt, mustnt, neednt, oughtnt, shant, shouldnt, wasnt, "
        "werent, wont, wouldnt"
    ),
    # Negates the next word only.
    "near negation": "least",
    # These resemble negations, but either intensify what follows or leave it unchanged.
    "emphatic": "never so, never this",
    "neutral": "at least, very least, without a doubt, without doubt",
}


class LexiconEntry(NamedTuple):
    """The kind and optional valence of a lexicon term."""

    kind: str
    valence: float | None


class ScoringRules(NamedTuple):
    """A tokenizer and a function that computes total valence from ``(text, tokens, entries)``.

    ``tokenize`` also receives all known terms, from both the lexicon and ``vocabulary``.
    ``entries`` contains a `LexiconEntry` or null for each token.
    """

    tokenize: Callable[[Column, Collection[str]], Column]
    total: Callable[[Column, Column, Column], Column]
    vocabulary: Mapping[str, LexiconEntry] = {}


def build_entry_lookup(
    entries: Mapping[str, LexiconEntry],
) -> Callable[[Column], Column]:
    """Compile a small lexicon into a lookup expression that returns a term's entry, or null."""
    # Spark map lookups are linear scans, so hash the terms into buckets of about one entry each.
    buckets = [{} for _ in range(len(entries) + 1)]
    for term, entry in entries.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = entry._asdict()
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)),
        "array<map<string, struct<kind: string, valence: double>>>",
    )
    return lambda term: hash_table[
        (F.crc32(term.cast("binary")) % len(buckets)).cast("int")
    ][term]


def compound_score(total: Column) -> Column:
    """Normalise a total valence to the range [-1, 1], rounded to four decimals."""
    return let(total, lambda x: F.round(x / F.sqrt(x * x + NORMALISER), 4))


def _punctuation_boost(text: Column) -> Column:
    exclamations = count_occurrences(text, "!")
    questions = count_occurrences(text, "?")
    return EXCLAMATION_BOOST * F.least(exclamations, F.lit(MAX_EXCLAMATIONS)) + (
        F.when(questions > 3, MANY_QUESTIONS_BOOST)
        .when(questions > 1, QUESTION_BOOST * questions)
        .otherwise(0)
    )


def _valence_in_context(
    document: Column, place: Column, loud_modifiers: bool
) -> Column:
    """Adjust the valence at index ``place`` for all caps, the three preceding tokens and "but"."""
    entries = document["entries"]
    valence = entries[place]["valence"]

    def get_caps_boost(index: Column) -> Column:
        has_caps_emphasis = document["has_lower_case"] & document["tokens"][
            index
        ].rlike("^[A-Z][A-Z' -]*$")
        return F.when(has_caps_emphasis, CAPITALS_BOOST).otherwise(0)

    boost, factor = get_caps_boost(place), F.lit(1.0)
    for distance, weight in enumerate(DEGREE_BY_DISTANCE, start=1):
        kind = F.get(entries, place - distance)["kind"]
        caps_boost = get_caps_boost(place - distance) if loud_modifiers else 0
        degree = weight * (DEGREE_BOOST + caps_boost)
        boost += (
            F.when(kind == "booster", degree)
            .when(kind == "dampener", -degree)
            .otherwise(0)
        )
        negations = ["negation", "near negation"] if distance == 1 else ["negation"]
        factor *= (
            F.when(kind.isin(negations), NEGATION_FACTOR)
            .when(kind == "emphatic", EMPHATIC_FACTOR)
            .otherwise(1)
        )
    but_index = document["first_but"]
    contrast = (
        F.when(place < but_index, BEFORE_BUT)
        .when(place > but_index, AFTER_BUT)
        .otherwise(1)
    )
    return F.when(
        valence != 0, (valence + F.signum(valence) * boost) * factor * contrast
    )


def _total_in_context(
    text: Column, tokens: Column, entries: Column, loud_modifiers: bool = False
) -> Column:
    def sum_valences(document: Column) -> Column:
        valence_at = partial(
            _valence_in_context, document, loud_modifiers=loud_modifiers
        )
        return array_sum(
            F.transform(document["entries"], lambda _, place: valence_at(place))
        )

    def add_punctuation_boost(x: Column) -> Column:
        return F.when(
            F.abs(x) > EPSILON, x + F.signum(x) * _punctuation_boost(text)
        ).otherwise(0.0)

    document = F.struct(
        tokens.alias("tokens"),
        entries.alias("entries"),
        text.rlike("[a-z]").alias("has_lower_case"),
        (F.nullifzero(F.array_position(lowercase_tokens(tokens), "but")) - 1).alias(
            "first_but"
        ),
    )
    return let(let(document, sum_valences), add_punctuation_boost)


def _built_in_entries() -> dict[str, LexiconEntry]:
    valences = {
        term: LexiconEntry("valence", value)
        for term, value in (EMOTICONS | IDIOMS).items()
    }
    return valences | {
        term: LexiconEntry(kind, None)
        for kind, terms in MODIFIERS.items()
        for term in terms.split(", ")
    }


def _tokenize_words(text: Column, _terms: Collection[str]) -> Column:
    return words(text)


def _tokenize_words_and_phrases(text: Column, terms: Collection[str]) -> Column:
    """Tokenize text into words, known phrases and emoticons, using leftmost-longest matching.

    A phrase consists of words joined by spaces or hyphens. Any other non-word term is treated as
    an emoticon and matches only when separated from adjacent words.
    """
    word_pattern = "[a-z]++(?:'[a-z]++)*+"
    non_word_terms = sorted(
        (t for t in terms if t and not re.fullmatch(word_pattern, t)),
        key=len,
        reverse=True,
    )
    phrases, emoticons = [], []
    for term in non_word_terms:
        is_phrase = re.fullmatch(f"{word_pattern}(?:[ -]{word_pattern})+", term)
        (phrases if is_phrase else emoticons).append(re.escape(term))
    pattern = (
        rf"(?i)(?<![^ .!?])(?:{'|'.join(emoticons)})(?![^ .,!?])"
        rf"|(?=[a-z]++[ '-])(?:{'|'.join(phrases)})(?!'?[a-z])|{word_pattern}"
    )
    normalised = F.regexp_replace(
        F.replace(text, F.lit("’"), F.lit("'")), r"[\s\h]+", " "
    )
    return F.regexp_extract_all(normalised, F.lit(pattern), 0)


def _full_total(text: Column, tokens: Column, entries: Column) -> Column:
    negation = F.struct(
        F.lit("negation").alias("kind"), F.lit(None).cast("double").alias("valence")
    )

    def resolve_entry(term: Column, entry: Column) -> Column:
        return F.coalesce(entry, F.when(term.endswith("n't"), negation))

    entries = F.zip_with(lowercase_tokens(tokens), entries, resolve_entry)
    return _total_in_context(text, tokens, entries, loud_modifiers=True)


# Sums word valences without adjusting for context.
PLAIN_SUM = ScoringRules(
    _tokenize_words, lambda _text, _tokens, entries: array_sum(entries["valence"])
)
# Adds all-caps emphasis, boosters and dampeners, negation, contrastive "but" and punctuation.
CORE_RULES = ScoringRules(_tokenize_words, _total_in_context)
# Adds idioms, emoticons, contractions, special negation phrases and all-caps modifiers.
FULL_RULES = ScoringRules(_tokenize_words_and_phrases, _full_total, _built_in_entries())
