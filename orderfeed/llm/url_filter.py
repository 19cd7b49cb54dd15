"""Classify pages by URL, using host and path rules first and then a term blocklist."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate
from pyspark.sql.pandas.types import from_arrow_type

from orderfeed.llm.columns import text_or_empty, unwrap_rows, wrap_rows

ALLOW, BLOCK = "allow", "block"

# Any one of these terms flags a URL as adult content, gambling, drug spam or piracy.
STRICT_TERMS = (
    "camgirls casino casinos cialis hentai keygen porn porno sexcam sportsbook viagra warez xxx"
).split()

# Terms that are harmless alone but common in such URLs, split into strong and weak signals.
_STRONG_TERMS = (
    "adult bet bets betting escort jackpot nude pills poker sex slots spam".split()
)
_WEAK_TERMS = "ads bonus cams cheap crack dating free hot loans pharmacy win".split()
SOFT_TERMS = dict.fromkeys(_STRONG_TERMS, 1.0) | dict.fromkeys(_WEAK_TERMS, 0.5)

_MATCH_RESULT_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(f"A rule allows or blocks a host in lower case: {self}")

    @staticmethod
    def parse(verdict: str, text: str) -> Rule:
        """Parse a rule from ``HOST/PATH``, or from ``HOST`` alone to match all of its URLs."""
        host, slash, path = text.partition("/")
        return Rule(verdict, host.lower(), slash + path)

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks on any ``strict`` term, or on enough distinct ``soft`` terms with enough weight."""

    strict: Sequence[str] = tuple(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    least_soft_hits: int = 2
    least_soft_weight: float = 1.5


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), blocklist: TermBlocklist | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the blocklist hits for each ``url``.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased. The path extends from there to ``?`` or ``#``. The longest matching rule applies;
    ties prefer the longer host, then the blocking rule. If no rule matches, the blocklist applies.
    It is matched against the whole URL, percent-decoded and lowercased. Each term counts once, and
    only where it is not adjacent to a letter.

    A URL that is null or has no ``://`` gets an empty host and path. Rows are classified
    independently, so duplicates are preserved and empty input produces empty output. Result columns
    replace existing columns of the same name.
    """

    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def match_urls(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = _UrlMatcher(rules, blocklist or TermBlocklist())
        for columns in batches:
            results = map(matcher.examine, *(column.to_pylist() for column in columns))
            yield pa.array(list(results), _MATCH_RESULT_TYPE)

    url, url_pattern = text_or_empty("url"), "://([^/?#]*)([^?#]*)"
    host = regexp_extract(url, url_pattern, 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rows = wrap_rows(
        pages, url=url, host=host, path=regexp_extract(url, url_pattern, 2)
    )
    rows = rows.withColumn("finding", match_urls("url", "host", "path"))
    rows = rows.select("row", "host", "path", "finding.*")
    return unwrap_rows(rows, *rows.columns[1:])


class _UrlMatcher:
    """Indexes rules by host and terms with Aho-Corasick, so long lists add no cost per URL."""

    def __init__(self, rules: Sequence[Rule], blocklist: TermBlocklist):
        self._rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self._rules.setdefault(rule.host, []).append(rule)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules), default=0
        )
        self._vocabulary = blocklist
        self._strict = {term.lower() for term in blocklist.strict}
        self._soft = {term.lower(): weight for term, weight in blocklist.soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in {*self._strict, *self._soft}:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def examine(self, url: str, host: str, path: str) -> tuple:
        terms = self._terms_in(unquote(url).lower())
        strict_hits = terms & self._strict
        soft_hits = sorted(terms - self._strict)
        weight = float(sum(self._soft[term] for term in soft_hits))
        has_enough_hits = len(soft_hits) >= self._vocabulary.least_soft_hits
        blocked = (
            strict_hits
            or has_enough_hits
            and weight >= self._vocabulary.least_soft_weight
        )
        if rule := self._rule_for(host, path):
            return str(rule), rule.verdict, len(strict_hits), len(soft_hits), weight
        return (
            None,
            BLOCK if blocked else ALLOW,
            len(strict_hits),
            len(soft_hits),
            weight,
        )

    def _rule_for(self, host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", self._most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            r
            for d in domains
            for r in self._rules.get(d, ())
            if path.startswith(r.path)
        )
        return max(
            matches, key=lambda r: (len(str(r)), len(r.host), r.verdict), default=None
        )

    def _terms_in(self, url: str) -> set[str]:
        padded = f" {url} "
        return {
            term
            for end_idx, term in (
                self._automaton.iter(url) if len(self._automaton) else ()
            )
            if not (
                padded[end_idx + 1 - len(term)].isalpha()
                or padded[end_idx + 2].isalpha()
            )
        }
