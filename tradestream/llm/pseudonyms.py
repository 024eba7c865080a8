"""Format-preserving PII pseudonymisation using only built-in Spark functions.

Each validated number, date or email address goes through a keyed Feistel permutation over all valid
values of its format. The mapping is therefore one-to-one and deterministic across documents and
runs, and needs no lookup table or shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.functions.arrays import let
from tradestream.llm.feistel import FeistelCipher
from tradestream.llm.identifier_formats import FORMATS, IdentifierFormat, interleave

# Don't match inside a longer word or a decimal number, but allow a time to follow a date.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[IdentifierFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` and add ``pii_kinds``, listing each replaced value's kind in order.

    Values that fail validation, such as a card number with a wrong check digit, are left unchanged.
    A null text stays null and has no kinds. Rows are processed independently, so duplicates are
    preserved. Other columns pass through, but an existing ``pii_kinds`` is overwritten. As with any
    random permutation, each of a format's N values maps to itself with probability 1/N.

    Anyone with ``key`` can recover the original values using `restore`. The key appears in the
    query plan, so redact it from logs with ``spark.sql.redaction.string.regex``.
    """
    return _replace_pii(docs, FeistelCipher(key), formats)


def restore(
    docs: DataFrame, key: str, formats: Sequence[IdentifierFormat] = FORMATS
) -> DataFrame:
    """Undo `pseudonymise`, given the same key and formats."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True), formats)


def _replace_pii(
    docs: DataFrame, cipher: FeistelCipher, formats: Sequence[IdentifierFormat]
) -> DataFrame:
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    text = F.col("text").cast("string")
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    matches = F.when(text.rlike("[0-9@]"), matches).otherwise(F.array())
    replacements = F.transform(
        matches, lambda value: _replace_value(value, cipher, formats)
    )

    def apply_replacements(replacements: Column) -> Column:
        replaced_text = interleave(F.split(text, pattern), replacements["value"])
        return F.struct(
            F.when(F.size(replacements) > 0, replaced_text)
            .otherwise(text)
            .alias("text"),
            F.array_compact(replacements["kind"]).alias("kinds"),
        )

    return docs.withColumn(
        "pii_kinds", let(replacements, apply_replacements)
    ).withColumns(
        {"text": F.col("pii_kinds.text"), "pii_kinds": F.col("pii_kinds.kinds")}
    )


def _replace_value(
    value: Column, cipher: FeistelCipher, formats: Sequence[IdentifierFormat]
) -> Column:
    """Return ``(value, kind)``: the pseudonym and its kind, or the original and null if invalid."""
    format_matches = [
        F.when(
            value.rlike(f"^(?:{fmt.pattern})$"),
            F.when(fmt.is_valid(value), format_index),
        )
        for format_index, fmt in enumerate(formats)
    ]

    def build_replacement(format_index: Column) -> Column:
        def dispatch(build_expr: Callable[[IdentifierFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        kind = dispatch(lambda fmt: F.lit(fmt.kind))
        digits = let(
            dispatch(lambda fmt: F.array(*fmt.read(value))),
            lambda encoded: cipher.permute(encoded[0], encoded[1], kind),
        )
        pseudonym = let(
            digits, lambda permuted: dispatch(lambda fmt: fmt.write(value, permuted))
        )
        result = F.when(format_index.isNull(), value).otherwise(pseudonym)
        return F.struct(result.alias("value"), kind.alias("kind"))

    return let(F.coalesce(*format_matches), build_replacement)
