"""Allow or block URLs by host and path, scaling to many millions of rules.

Rules are indexed in a :class:`~starmart.llm.digest_array.DigestArray`, so pages are matched within their
partitions without a shuffle, regardless of host skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import make_arrow_udf
from starmart.llm.digest_array import DigestArray
from starmart.llm.spans import to_strings
from starmart.llm.urls import ascii_lower, extract_host, extract_path

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Suffix of the key that stores a host's rule path lengths. It cannot occur in a URL's host or path.
_HOST_MARKER = "#"
_RULE_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class UrlRules:
    """Rules that match URLs by host, including all subdomains, and by path prefix."""

    entries: DigestArray
    longest_host: int

    @classmethod
    def build(cls, rules: DataFrame, **layout: int) -> UrlRules:
        """Index rows of ``host``, ``path`` and ``verdict``; ``layout`` is passed to :meth:`DigestArray.build`.

        A null path is treated as empty and matches every URL of the host. A rule with conflicting verdicts blocks.
        Rules with a missing host, a non-empty path without a leading slash, or an unknown verdict are ignored.
        """
        host = F.col("host")
        path = F.col("path")
        verdict = F.col("verdict")
        normalised = rules.select(
            ascii_lower(host).alias("host"),
            F.coalesce(path, F.lit("")).alias("path"),
            verdict,
        )
        valid_rules = normalised.filter(
            host.rlike(r"\A[^/?#]+\z")
            & path.rlike(r"\A(/[^?#]*)?\z")
            & verdict.isin(ALLOW, BLOCK)
        )
        verdicts = valid_rules.groupBy(F.concat(host, path).alias("key")).agg(
            F.bool_or(verdict == BLOCK).alias("blocks")
        )
        hosts = valid_rules.groupBy(
            F.concat(host, F.lit(_HOST_MARKER)).alias("key")
        ).agg(F.collect_set(F.length(path)).alias("path_lengths"))
        (max_host_length,) = valid_rules.agg(F.max(F.length(host))).first()
        entries = verdicts.unionByName(hosts, allowMissingColumns=True)
        return cls(DigestArray.build(entries, **layout), max_host_length or 0)

    def judge(
        self, pages: DataFrame, url_column: str = "url", default_verdict: str = ALLOW
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule`` and ``verdict`` columns, replacing any existing columns with those names.

        ``rule`` is the longest matching rule, as its host followed by its path. Ties go to a blocking rule, then
        to the longer host. If no rule matches, as with a null or malformed URL, ``rule`` is null and the verdict
        is ``default_verdict``. Duplicate rows are preserved, and empty input produces empty output.
        """

        def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return pa.array(
                self._rulings(to_strings(hosts), to_strings(paths), default_verdict),
                _RULE_MATCH_TYPE,
            )

        host = extract_host(F.col(url_column))
        path = extract_path(F.col(url_column))
        match = make_arrow_udf(
            pages.sparkSession, match_rules, "struct<rule:string,verdict:string>"
        )(host, path)
        return pages.withColumns(
            {
                "host": host,
                "path": path,
                "rule": match["rule"],
                "verdict": match["verdict"],
            }
        )

    def _rulings(
        self, hosts: list[str], paths: list[str], default_verdict: str
    ) -> list[tuple[str | None, str]]:
        """Return each URL's rule and verdict, looking up domains first and then only path prefixes that could match."""
        domains_by_host = {host: self._domains(host) for host in set(hosts)}
        host_keys = {
            domain + _HOST_MARKER
            for domains in domains_by_host.values()
            for domain in domains
        }
        path_lengths = self.entries.look_up(list(host_keys), "path_lengths")
        candidates = [
            [
                domain + path[:length]
                for domain in domains_by_host[host]
                for length in path_lengths.get(domain + _HOST_MARKER, ())
            ]
            for host, path in zip(hosts, paths)
        ]
        is_blocking = self.entries.look_up(
            list({key for keys in candidates for key in keys}), "blocks"
        )
        best_matches = [
            max(
                (key for key in keys if key in is_blocking),
                key=lambda rule: (len(rule), is_blocking[rule]),
                default=None,
            )
            for keys in candidates
        ]
        return [
            (
                rule,
                (
                    default_verdict
                    if rule is None
                    else BLOCK if is_blocking[rule] else ALLOW
                ),
            )
            for rule in best_matches
        ]

    def _domains(self, host: str) -> list[str]:
        """Return the host and its parent domains, longest first, skipping any longer than the longest rule host."""
        suffix = f".{host}"[-self.longest_host - 1 :]
        return [
            suffix[i + 1 :] for i, character in enumerate(suffix) if character == "."
        ]
