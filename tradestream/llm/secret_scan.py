"""Detect credentials in text using only built-in Spark functions, without a shuffle.

Known formats are matched by regex. Other secrets are detected by entropy: a window slides over each
token (a maximal run of one character class), and its Shannon entropy is updated incrementally from
the counts of the incoming and outgoing characters. An allowlist suppresses false positives.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.functions.arrays import array_scan, let


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule whose capture ``group`` holds a secret of at least ``min_length`` characters.

    The group must end the match of ``pattern``. Matches are leftmost and non-overlapping, even
    when one is later dropped as too short.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags a token over ``alphabet`` if any ``window``-length substring reaches ``bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 16, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.9
    ),
)

# High-entropy tokens that are not secrets.
ALLOWLIST_PATTERNS = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|\d*+[+/_-]\d*+)++\d*$",  # words, names and paths
    r"^[\d+/_-]+$",  # numbers
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|redacted",  # placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"^sha(?:256|384|512)-",  # integrity hashes of public files
)


def find_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, the ``(kind, start, end)`` spans in ``text`` (code points, end-exclusive).

    Spans are sorted by start, then by kind in the order given. Matches of ``rules`` are never
    suppressed. A high-entropy token is reported in full unless it matches an ``allowed`` pattern
    or is contained in a span that sorts before it. Null text is treated as empty and has no spans.
    Rows are processed independently. Other columns pass through, but ``secrets`` is overwritten.

    By default a rule's span covers only the secret, which suits redaction. With ``whole_matches``
    it covers the entire match, so an assignment's span starts at its keyword.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    allowlist_regex = "|".join(f"(?:{pattern})" for pattern in allowed) or "(?!)"

    def find_pattern_spans(order: int, rule: SecretPattern) -> Column:
        def get_secret_length(match: Column) -> Column:
            length = F.length(F.regexp_extract(match, rule.pattern, rule.group))
            return F.when(
                length >= rule.min_length, F.length(match) if whole_matches else length
            )

        return _find_match_spans(text, rule.pattern, order, get_secret_length)

    def find_entropy_spans(order: int, char_class: CharacterClass) -> Column:
        def get_secret_length(token: Column) -> Column:
            is_high_entropy = (
                max_window_entropy(token, char_class) >= char_class.bits - 1e-9
            )
            return F.when(
                ~token.rlike(allowlist_regex) & is_high_entropy, F.length(token)
            )

        # Java matches explicit character lists faster than ranges. The lookbehind ensures each
        # token is only tried from its first character.
        charset = f"[{re.escape(char_class.alphabet)}]"
        return _find_match_spans(
            text,
            f"(?<!{charset}){charset}{{{char_class.window},}}",
            order,
            get_secret_length,
        )

    spans = F.concat(
        *(find_pattern_spans(order, rule) for order, rule in enumerate(rules)),
        *(
            find_entropy_spans(order, char_class)
            for order, char_class in enumerate(classes, len(rules))
        ),
    )
    kinds = F.lit([detector.kind for detector in (*rules, *classes)])

    def label_span(span: Column) -> Column:
        kind = F.get(kinds, span["order"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    findings = let(
        F.sort_array(spans), lambda spans: _drop_nested_spans(spans, len(rules))
    )
    return docs_df.withColumn("secrets", F.transform(findings, label_span))


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each contiguous range of ``text`` covered by `find_secrets` spans with one ``mask``."""

    def apply_mask(running_max_ends: Column) -> Column:
        def mask_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            chunk = F.concat(
                text.substr(prev_end + 1, span["start"] - prev_end), F.lit(mask)
            )
            return F.when((index == 0) | (span["start"] > prev_end), chunk)

        tail = F.substr(text, F.coalesce(F.array_max(running_max_ends), F.lit(0)) + 1)
        return F.concat(F.array_join(F.transform(secrets, mask_span), ""), tail)

    return let(array_scan(secrets["end"], F.greatest), apply_mask)


def max_window_entropy(token: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of ``token``, in bits per character.

    The token must be at least one window long. With character counts c, a window of w characters
    has entropy log w - sum(c log c) / w. Only the terms for the outgoing and incoming characters
    change as the window slides.
    """
    width = char_class.window
    terms = [count * math.log2(count or 1) for count in range(width + 1)]
    deltas = F.lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = state["counts"]
        increase = F.get(
            deltas, F.get(counts, incoming) - (incoming == outgoing).cast("int")
        )
        decrease = F.coalesce(F.get(deltas, F.get(counts, outgoing) - 1), F.lit(0.0))
        total = state["total"] + increase - decrease

        def update_count(count: Column, symbol: Column) -> Column:
            return (
                count
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int")
            )

        min_total = F.least(state["least"], F.when(step["full"], total))
        return build_state(F.transform(counts, update_count), total, min_total)

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, index: Column) -> Column:
            outgoing = F.coalesce(F.get(symbols, index - width), F.lit(-1)).alias(
                "leaves"
            )
            return F.struct(
                symbol.alias("enters"), outgoing, (index >= width - 1).alias("full")
            )

        return F.transform(symbols, build_step)

    alphabet = F.lit(char_class.alphabet)
    symbols = F.transform(
        F.split(token, ""), lambda char: F.position(char, alphabet) - 1
    )
    initial_state = build_state(
        F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0.0), F.lit(terms[-1])
    )
    return (
        math.log2(width)
        - F.aggregate(let(symbols, build_steps), initial_state, slide_window)["least"]
        / width
    )


def _find_match_spans(
    text: Column, pattern: str, order: int, length_fn: Callable[[Column], Column]
) -> Column:
    """Return ``(start, order, end)`` for the last ``length_fn(match)`` characters of each match.

    Matches with a null length are dropped. Offsets are derived from the lengths of the matches
    and of the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def build_span(match: Column, end: Column) -> Column:
            start = (end - length_fn(match)).alias("start")
            return F.struct(start, F.lit(order).alias("order"), end.alias("end"))

        spans = F.zip_with(
            matches, array_scan(offset_deltas, lambda acc, x: acc + x), build_span
        )
        spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _drop_nested_spans(spans: Column, num_rules: int) -> Column:
    """Drop entropy findings that are contained in an earlier span. ``spans`` must be sorted."""

    def filter_spans(running_max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            return (span["order"] < num_rules) | (span["end"] > prev_end)

        return F.filter(spans, should_keep)

    return let(array_scan(spans["end"], F.greatest), filter_spans)
