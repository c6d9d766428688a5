"""Classify URLs using site rules and a weighted blocklist of terms."""

import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.workers import prepare_workers

_HITS_TYPE = pa.list_(
    pa.struct(
        {
            "term": pa.string(),
            "strict": pa.bool_(),
            "weight": pa.float64(),
            "count": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class SiteRule:
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule can allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms and thresholds for URL filtering.

    A URL is blocked if it contains any `strict` term, or at least `min_soft_terms` distinct `soft`
    terms with a total weight of at least `min_soft_weight`. Matches adjacent to a letter are
    ignored unless the term is in `inside_words`.
    """

    strict: frozenset[str]
    soft: Mapping[str, float]
    inside_words: frozenset[str] = frozenset()
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


# Terms typical of adult, gambling, pharmacy and advertising sites. Common words get lower weights.
_UNAMBIGUOUS_TERMS = frozenset("hentai porn viagra warez".split())
_STRICT_TERMS = frozenset("camgirl casino cialis keygen sportsbook xxx".split())
_SUSPICIOUS_TERMS = """
    ads adult bet bets betting crack escort gambling jackpot lottery nude payday pills poker replica
    roulette sex slots spam torrent
""".split()
_COMMON_TERMS = (
    "bonus cash cheap click dating farm free hot loans prize track webcam win".split()
)

DEFAULT_VOCABULARY = Vocabulary(
    strict=_STRICT_TERMS | _UNAMBIGUOUS_TERMS,
    soft=dict.fromkeys(_SUSPICIOUS_TERMS, 1.0) | dict.fromkeys(_COMMON_TERMS, 0.5),
    inside_words=_UNAMBIGUOUS_TERMS,
)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `hits` and `verdict` (allow or block) for each row's `url`.

    The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches,
    the vocabulary is used: an Aho-Corasick automaton counts its terms in the full percent-decoded,
    lowercased URL, and `hits` lists the matches.

    The host extends from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    extends from there to the next `?` or `#`. Both are empty if the URL has no `://`. A null URL is
    treated as empty and allowed. All rows and other columns are preserved; existing columns with
    the output names are overwritten. No shuffle is required.
    """
    prepare_workers(pages_df.sparkSession)

    @F.arrow_udf(from_arrow_type(_HITS_TYPE))
    def find_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(vocabulary)
        for urls in batches:
            yield pa.array(
                [
                    _find_term_hits(url, automaton, vocabulary)
                    for url in urls.to_pylist()
                ],
                _HITS_TYPE,
            )

    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule = _longest_matching_rule(rules)
    term_verdict = F.when(
        _is_blocked_by_terms(F.col("hits"), vocabulary), "block"
    ).otherwise("allow")
    return (
        pages_df.withColumns({"host": host, "path": path})
        .withColumns({"rule": rule["name"], "hits": find_hits(url)})
        .withColumn("verdict", F.coalesce(rule["verdict"], term_verdict))
    )


def _longest_matching_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), F.col("host"))
    rule_matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _is_blocked_by_terms(hits: Column, vocabulary: Vocabulary) -> Column:
    total_weight = F.aggregate(
        hits, F.lit(0.0), lambda total, hit: total + hit["weight"]
    )
    meets_soft_thresholds = (F.size(hits) >= vocabulary.min_soft_terms) & (
        total_weight >= vocabulary.min_soft_weight
    )
    return F.exists(hits, lambda hit: hit["strict"]) | meets_soft_thresholds


def _build_automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in {*vocabulary.strict, *vocabulary.soft}:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def _find_term_hits(
    url: str, automaton: ahocorasick.Automaton, vocabulary: Vocabulary
) -> list[tuple]:
    text = f" {unquote(url).lower()} "
    counts = Counter(
        term
        for end_index, term in (automaton.iter(text) if len(automaton) else ())
        if term in vocabulary.inside_words
        or not (text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha())
    )
    return [
        (term, term in vocabulary.strict, vocabulary.soft.get(term, 0.0), count)
        for term, count in sorted(counts.items())
    ]
