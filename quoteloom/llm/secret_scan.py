"""Secret scanning that uses corpus-wide ownership to distinguish live credentials from examples.

A tutorial key appears under many owners, while a leaked key has a single owner regardless of how
many of their repositories contain it. The scan runs entirely in Spark SQL and never shuffles or
returns plaintext secrets: candidates are represented by hashes and offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.relational import join_lookup, store
from quoteloom.llm.tables import select_keyed_texts, text_version


@dataclass(frozen=True)
class Rule:
    """A regex rule whose capture ``group`` holds a secret of at least ``min_length`` characters.

    Matches of ``base`` rules are always reported. Others are reported only if classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", base=True),
    Rule("hex", r"[0-9a-f]{16,}", base=True),
    Rule(
        "prefixed",
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Rule("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
    Rule("url", r"://[^\s:/@]{1,100}:([^\s:/@]{8,200})@", group=1),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|123456|password|\$\{"
)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for classifying a secret as ``example``, ``placeholder`` or ``live``.

    An example has at least ``owners`` owners, or multiple owners and at least ``repositories``
    repositories. Otherwise, a secret is a placeholder if it matches the placeholder pattern or has
    less than ``min_entropy`` bits of entropy per character. All other secrets are live.
    """

    owners: int = 3
    repositories: int = 20
    min_entropy: float = 2.5


def _entropy(value: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _extract_matches(rule: Rule) -> Column:
    """Extract the rule's matches, each paired with the text since the previous match."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    return F.when(F.rlike("text", pattern), matches)


def _find_candidates(
    texts: DataFrame, rules: Sequence[Rule], min_entropy: float
) -> DataFrame:
    """Return one row per match.

    Spark SQL regex extraction returns no offsets, so they are computed as running sums of lengths.
    """
    keys = ["doc_id", "version", "owner", "repository", "rule"]
    by_rule = texts.select(
        "*", F.posexplode(F.array(*map(_extract_matches, rules))).alias("rule", "hits")
    )
    secret = F.col("hit.secret")
    matches = (
        by_rule.select(*keys, F.posexplode("hits").alias("number", "hit"))
        .where(secret.isNotNull())
        .select(
            *keys,
            "number",
            F.length("hit.gap").alias("gap"),
            F.length("hit.match").alias("size"),
            F.length(secret).alias("secret_size"),
            F.unhex(F.sha2(secret, 256)).alias("secret_hash"),
            (
                (_entropy(secret) >= min_entropy) & ~secret.rlike(_PLACEHOLDER_PATTERN)
            ).alias("random"),
        )
        .distinct()
    )
    end = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy(*keys).orderBy("number")
    )
    min_length = F.lit([rule.min_length for rule in rules])[F.col("rule")]
    return (
        matches.withColumn("end", end)
        .where(F.col("secret_size") >= min_length)
        .selectExpr(*keys, "end - size AS start", "end", "secret_hash", "random")
    )


def scan_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    ownership: OwnershipThresholds = OwnershipThresholds(),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start offset and rule.

    Each finding has a ``kind``, ``start`` and ``end`` offsets in code points, its rule's ``base``
    flag, corpus-wide counts of the ``owners`` and ``repositories`` containing the secret, and a
    ``verdict``. ``owner`` and ``repository`` are column names. Null counts as one distinct value in
    these columns, so unknown owners alone never classify a secret as an example. Null or empty
    texts have no findings, and long texts are not truncated. Duplicate rows are counted once and
    get identical results, while distinct texts with the same ID get separate results. Empty input
    produces empty output. Other columns are ignored.
    """
    ownership_columns = F.col(owner).alias("owner"), F.col(repository).alias(
        "repository"
    )
    texts = select_keyed_texts(documents, text_version(), *ownership_columns)
    candidates = store(
        _find_candidates(texts, rules, ownership.min_entropy), "candidates"
    )
    ownership_counts = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    is_example = (owners >= ownership.owners) | (owners > 1) & (
        repositories >= ownership.repositories
    )
    classified = join_lookup(
        candidates, ownership_counts, "secret_hash", salt_by="doc_id"
    ).withColumns(
        {
            "kind": F.lit([rule.kind for rule in rules])[F.col("rule")],
            "base": F.lit([rule.base for rule in rules])[F.col("rule")],
            "verdict": (
                F.when(is_example, "example")
                .when(F.col("random"), "live")
                .otherwise("placeholder")
            ),
        }
    )
    finding = F.struct(
        "kind", "start", "end", "base", "owners", "repositories", "verdict"
    )
    ordered = F.sort_array(
        F.collect_set(F.struct("start", "rule", finding.alias("finding")))
    )
    findings = classified.where("base OR verdict = 'live'").groupBy("doc_id", "version")
    findings = findings.agg(ordered["finding"].alias("findings"))
    return texts.join(findings, ["doc_id", "version"], "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )
