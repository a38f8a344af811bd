"""Detects and masks personal data (PII) using only Spark SQL expressions, without a shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms
them, and context words raise or lower their score. Matches are leftmost and don't overlap within a type, and a match
that fails validation is dropped without a retry. Spans of different types may overlap.

Rows are processed independently, so ids may be null or duplicated. A null or empty text has no spans. The patterns
use possessive quantifiers and are anchored at the start of a run, to avoid quadratic backtracking and stack overflows
on very long texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from gridlens.functions.expressions import literal
from gridlens.llm.corpus import read_corpus_table

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.15

# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "order",
    "invoice",
    "serial",
    "isbn",
    "checksum",
    "commit",
    "sample",
)

_TEXT = "coalesce(CAST(text AS STRING), '')"
_DIGITS = "regexp_replace(found, '[^0-9]', '')"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated once even if used in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_sums(array_sql: str) -> str:
    """Build SQL for a non-empty array's prefix sums by recursive doubling. Appending one by one would be quadratic."""
    return f"""aggregate(sequence(0, CAST(log2(size({array_sql})) AS INT)), {array_sql}, (totals, step) ->
        transform(totals, (total, place) -> total + coalesce(get(totals, place - shiftleft(1, step)), 0)))"""


def _luhn(min_digits: int, max_digits: int) -> str:
    checksum = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + element_at(
        if(place % 2 = 0, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), sequence(0, 9)), ascii(substr(digits, -place)) - 47))"""
    length_check = f"length(digits) >= {min_digits} AND length(digits) <= {max_digits}"
    return _let("digits", _DIGITS, f"{length_check} AND {checksum} % 10 = 0")


# IBAN checksum: move the first four characters to the end and map letters to 10 through 35.
# The IBAN is valid if the result modulo 97 is 1.
_MOD_97 = _let(
    "account",
    "replace(found, ' ', '')",
    """length(account) >= 15 AND length(account) <= 34 AND 1 = aggregate(
        regexp_extract_all(concat(substr(account, 5), substr(account, 1, 4)), '.', 0), 0,
        (rest, sign) -> if(sign <= '9', rest * 10 + ascii(sign) - 48, rest * 100 + ascii(sign) - 55) % 97)""",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``pattern`` is a Java regular expression that never matches the empty string. ``validator`` is a SQL predicate on
    the matched text, named ``found``. ``hint`` is a cheap prefilter pattern: texts that don't match it are skipped.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: tuple[str, ...]
    validator: str = "true"


# These base scores are high enough that negative context never drops them below MIN_SCORE.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.85,
        context=("mail", "email", "contact", "write", "correo", "courriel"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=r"\.[0-9]",
        score=0.7,
        context=("ip", "address", "host", "server", "client", "login"),
        validator="forall(split(found, '[.]'), part -> part RLIKE '^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$')",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        score=0.75,
        context=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        validator=_luhn(12, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.7,
        context=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        validator=f"{_DIGITS} RLIKE '^.{{9,15}}$'",
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]?[0-9][A-Z0-9]{0,2})?)\b",
        hint="[A-Z][0-9]",
        score=0.8,
        context=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        validator=_MOD_97,
    ),
    # The remaining types have no checksum and only reach MIN_SCORE near a context word.
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="-[0-9]",
        score=0.35,
        context=("ssn", "social security", "taxpayer"),
        validator="NOT found RLIKE '^(?:000|666|9)|-00-|-0000'",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        hint="[0-9]",
        score=0.3,
        context=("token", "secret", "key", "password", "bearer", "credential"),
        validator="found RLIKE '[0-9]' AND found RLIKE '[A-Za-z]'",
    ),
)


def _has_context_word(words: Sequence[str]) -> str:
    any_word = "|".join(rf"\Q{word}\E" for word in words)
    return (
        "nearby RLIKE " + literal(rf"(?iu)(?<!\p{{L}})(?:{any_word})(?!\p{{L}})")
        if words
        else "false"
    )


def _candidate_spans(recognizer: Recognizer, rank: int) -> str:
    """Build SQL for all matches of one recognizer. Offsets are derived from the match and gap lengths."""
    context = f"concat(substr(gaps[i], -{CONTEXT_CHARACTERS}), ' ', substr(gaps[i + 1], 1, {CONTEXT_CHARACTERS}))"
    score = f"""least(1D, {recognizer.score}D + if({_has_context_word(recognizer.context)}, {CONTEXT_BONUS}D, 0D)
        - if({_has_context_word(NEGATIVE_CONTEXT_WORDS)}, {NEGATIVE_CONTEXT_PENALTY}D, 0D))"""
    spans = f"""transform(matches, (found, i) -> struct(
        ends[i] - length(found) AS start, {rank} AS rank, ends[i] AS end, {literal(recognizer.kind)} AS kind,
        if({recognizer.validator}, {_let("nearby", context, score)}, NULL) AS score))"""
    spans = _let("ends", _prefix_sums("strides"), spans)
    spans = _let(
        "strides",
        "transform(matches, (found, i) -> length(gaps[i]) + length(found))",
        spans,
    )
    spans = _let("gaps", f"split({_TEXT}, {literal(recognizer.pattern)})", spans)
    matches = f"regexp_extract_all({_TEXT}, {literal(recognizer.pattern)}, 0)"
    spans = _let("matches", matches, f"if(size(matches) > 0, {spans}, array())")
    return f"if({_TEXT} RLIKE {literal(recognizer.hint)}, {spans}, array())"


def _spans(recognizers: Sequence[Recognizer], min_score: float) -> str:
    candidates = ", ".join(
        _candidate_spans(recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    )
    confirmed = (
        f"sort_array(filter(concat({candidates}), span -> span.score >= {min_score}D))"
    )
    fields = ", ".join(
        f"span.{name} AS {name}" for name in ("kind", "start", "end", "score")
    )
    return f"transform({confirmed}, span -> struct({fields}))"


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace the ``spans`` column, an array of (``kind``, ``start``, ``end``, ``score``) structs.

    Spans are sorted by start, then by recognizer. Offsets are zero-based, in code points, and ``end`` is exclusive.
    """
    return docs.withColumn("spans", expr(_spans(recognizers, min_score)))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span in ``text`` by its kind, as in ``<EMAIL>``. A span inside an earlier one leaves no mark.

    A null text stays null, and all other columns are unchanged.
    """
    max_ends = """aggregate(sequence(0, CAST(log2(size(hits)) AS INT)), transform(hits, hit -> hit.end), (ends, step) ->
        transform(ends, (last, place) -> greatest(last, get(ends, place - shiftleft(1, step)))))"""
    chunk = _let(
        "done",
        "coalesce(get(reach, i - 1), 0)",
        """concat(array_join(slice(letters, done + 1, greatest(hit.start - done, 0)), ''),
            if(hit.end > done, concat('<', upper(hit.kind), '>'), ''))""",
    )
    masked = f"concat(array_join(transform(hits, (hit, i) -> {chunk}), ''), substr(text, element_at(reach, -1) + 1))"
    masked = _let("letters", "split(text, '')", _let("reach", max_ends, masked))
    return docs.withColumn(
        "text",
        expr(
            _let(
                "hits",
                _spans(recognizers, min_score),
                f"if(size(hits) > 0, {masked}, text)",
            )
        ),
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def query_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the four core types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(_format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )
