"""Finding and redacting credentials through a trigram index, in built-in functions only."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import unique_column_name
from tillroll.llm import trigram_index
from tillroll.llm.documents import join_decisions
from tillroll.llm.spans import match_end_offsets, redact
from tillroll.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """Each leftmost match of `pattern` is a secret if its `group` has `min_length` characters.

    The pattern must mean the same in Python, which analyses it, and in Java, which runs it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"the pattern for {self.kind} matches the empty text")


# Assigned passwords, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of common tokens, keys and credentials in URLs.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIzaSy[A-Za-z0-9_-]{33}"),
    SecretRule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_.-]{16,}"
    ),
    SecretRule("bearer", r"Authorization: Bearer [A-Za-z0-9._~+/=-]{16,}"),
    SecretRule("login", r"://[^\s/:@]+:[^\s/:@]+@"),
    SecretRule(
        "pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*KEY-----)?"
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add or replace the column `name`: the spans (`kind`, `start`, `end`) of each whole `text`.

    A rule runs only on the documents that have its mandatory trigrams, or on all if it has none.
    `index` may be a stored `trigram_index.build_index` of these documents.

    Spans are ordered by start, then by rule, and those of different rules may overlap. A null or
    empty text has none. Every row stays, with its other columns, whatever its `doc_id`.
    """
    if not rules:
        raise ValueError("expected at least one rule")
    queries = {
        number: query
        for number, rule in enumerate(rules)
        if (query := trigram_index.build_trigram_query(rule.pattern))
        != trigram_index.MATCH_ALL
    }
    met = unique_column_name(docs, f"_{name}_queries")
    if queries:
        index = trigram_index.build_index(docs) if index is None else index
        found = materialize(
            trigram_index.find_candidates(index, queries).toDF("key", met)
        )
        docs = join_decisions(docs, trigram_index.document_slot(), found, "left")

    def spans_of(number: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains(met, number) if number in queries else F.lit(True)
        )
        return F.when(is_candidate, _find_rule_spans(rule, number))

    per_rule = F.array_compact(
        F.array(*(spans_of(*numbered) for numbered in enumerate(rules)))
    )
    spans = F.transform(
        F.sort_array(F.flatten(per_rule)),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn(name, spans).drop(met)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """All rows of `docs` with the spans of `scan_secrets` replaced in their texts."""
    name = unique_column_name(docs, "_secrets")
    return redact(scan_secrets(docs, rules, name=name), F.col(name), placeholder).drop(
        name
    )


def _find_rule_spans(rule: SecretRule, number: int) -> Column:
    """The rule's spans in `text`, with fields in sorting order; null if it matches nowhere."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def span(end: Column, match: Column) -> Column:
        fields = {
            "start": end - F.length(match["whole"]),
            "rule": F.lit(number),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        long_enough = F.length(match["value"]) >= rule.min_length
        return F.when(
            long_enough, F.struct(*(value.alias(key) for key, value in fields.items()))
        )

    spans = F.zip_with(match_end_offsets(text, rule.pattern), matches, span)
    return F.when(text.rlike(rule.pattern), F.array_compact(spans))
