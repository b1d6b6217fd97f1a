"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. The scores are aggregated by host and by path within the host to form a
prior for documents from that site. Sites with few documents are shrunk towards their parent level: a path towards its
host, a host towards the corpus. The shrinkage strength is estimated from the between-host and between-path variance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    when,
)

from kerbside.functions.numeric import clip, fill_null, total
from kerbside.llm.text_classifier import TextClassifier
from kerbside.operators.frames import named
from kerbside.operators.joins import Lookup, lookup_join
from kerbside.scratch import materialize

# Bounds on prior strength, as document pseudo-counts. The upper bound represents zero variance between sites.
_WEAKEST, _STRONGEST = 2.0, 1e9
# Clip probabilities away from 0 and 1. The text epsilon is smaller so a confident text score outweighs any site prior.
_TEXT_DOUBT, _SITE_DOUBT = 1e-9, 1e-3


def parse_url_site(url_col: str) -> tuple[Column, Column]:
    """Return a URL's host, without ``www.``, and first directory (empty at the root). Both are null if unparsable."""
    host = regexp_replace(lower(try_parse_url(url_col, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url_col, lit("PATH")), r"^/([^/]*)/", 1)


@dataclass(frozen=True)
class Priors:
    """Corpus mean quality and the strengths of the host and path priors, as document pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, host_stats: DataFrame, mean: float) -> "Priors":
        """Estimate the priors by the method of moments, using an unbalanced nested ANOVA."""
        sums = host_stats.agg(
            *named(
                hosts=count("*"),
                paths=total("paths"),
                docs=total("host_docs"),
                good=total("host_good"),
                doc_squares=total("doc_squares"),
                path_squares=total("path_squares"),
                host_squares=total(col("host_good") ** 2 / col("host_docs")),
                path_pairs=total("path_pairs"),
                host_pairs=total(col("host_docs") ** 2),
                path_weight=total(col("path_pairs") / col("host_docs")),
            )
        ).first()
        if not sums.docs:
            return cls(mean, _STRONGEST, _STRONGEST)

        def estimate_variance(sum_squares: float, divisor: float) -> float:
            return max(sum_squares / divisor, 0.0) if divisor > 1e-6 else 0.0

        def estimate_strength(between_var: float) -> float:
            return (
                min(max(within_var / between_var, _WEAKEST), _STRONGEST)
                if between_var > 1e-12
                else _STRONGEST
            )

        within_dof = sums.docs - sums.paths
        within_var = (
            estimate_variance(sums.doc_squares - sums.path_squares, within_dof)
            if within_dof
            else mean * (1 - mean)
        )
        path_excess = (
            sums.path_squares
            - sums.host_squares
            - (sums.paths - sums.hosts) * within_var
        )
        path_var = estimate_variance(path_excess, sums.docs - sums.path_weight)
        host_excess = (
            sums.host_squares - sums.good**2 / sums.docs - (sums.hosts - 1) * within_var
        )
        host_excess -= (sums.path_weight - sums.path_pairs / sums.docs) * path_var
        host_var = estimate_variance(
            host_excess, sums.docs - sums.host_pairs / sums.docs
        )
        return cls(mean, estimate_strength(host_var), estimate_strength(path_var))


def _logit(probability: Column, epsilon: float) -> Column:
    probability = clip(probability, epsilon, 1 - epsilon)
    return log(probability / (1 - probability))


def _leave_one_out_mean(level: str, prior: Column, strength: float) -> Column:
    """Return the posterior mean of a document's site, excluding the document so its score is not counted twice."""
    other_count = col(f"{level}_docs") - 1
    other_sum = col(f"{level}_good") - col("evidence")
    return coalesce((other_sum + strength * prior) / (other_count + strength), prior)


def pool_evidence(scored: DataFrame) -> DataFrame:
    """Add ``host_quality``, ``path_quality`` and ``posterior`` to ``doc_id``, ``host``, ``path`` and ``evidence``.

    A document's posterior odds are its evidence odds times the odds ratio of its path to the corpus. A null host falls
    back to the corpus mean, and a null path to its host's quality. ``scored`` is read more than once.
    """
    evidence = col("evidence")
    doc_count = col("path_docs")
    evidence_sum = col("path_good")
    path_aggs = named(
        path_docs=count("*"), path_good=F.sum(evidence), doc_squares=F.sum(evidence**2)
    )
    path_stats = materialize(scored.groupBy("host", "path").agg(*path_aggs))
    mean = path_stats.agg(
        fill_null(F.sum(evidence_sum) / F.sum(doc_count), 0.5)
    ).first()[0]
    host_stats = materialize(
        path_stats.dropna(subset="host")
        .groupBy("host")
        .agg(
            *named(
                host_docs=F.sum(doc_count),
                host_good=F.sum(evidence_sum),
                paths=count("*"),
                doc_squares=F.sum("doc_squares"),
            ),
            *named(
                path_squares=F.sum(evidence_sum**2 / doc_count),
                path_pairs=F.sum(doc_count**2),
            ),
        )
    )
    priors = Priors.estimate(host_stats, mean)
    host_totals = host_stats.select("host", "host_docs", "host_good")
    site_stats = lookup_join(
        path_stats.drop("doc_squares"), host_totals, ["host"], "inner"
    )
    # Wrap the join key in an array so that null paths match (a null-safe join).
    site_key = {"site": array("host", "path")}
    log_odds = (
        _logit(evidence, _TEXT_DOUBT)
        + _logit(col("path_quality"), _SITE_DOUBT)
        - _logit(lit(mean), _SITE_DOUBT)
    )
    path_mean = when(
        col("path").isNotNull(),
        _leave_one_out_mean("path", col("host_quality"), priors.path_strength),
    )
    return (
        Lookup.computed(site_stats.withColumns(site_key).drop("host", "path"), ["site"])
        .join(scored.select("doc_id", "host", "path", "evidence").withColumns(site_key))
        .withColumn(
            "host_quality",
            _leave_one_out_mean("host", lit(priors.mean), priors.host_strength),
        )
        .withColumn("path_quality", path_mean.otherwise(col("host_quality")))
        .withColumn("posterior", 1 / (1 + exp(-log_odds)))
        .select(
            "doc_id",
            "host",
            "path",
            "evidence",
            "host_quality",
            "path_quality",
            "posterior",
        )
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``docs``, returning the columns of :func:`pool_evidence` plus a ``keep`` flag.

    Texts are read once, in full, and never shuffled. A null or blank text has evidence 0. Duplicate rows each count
    towards their site and get the same result. ``keep`` is true where the posterior is at least ``threshold``.
    """
    site_cols = named(host=host.cast("string"), path=path.cast("string"))
    scored = materialize(
        docs.select("doc_id", *site_cols, classifier.evidence("text").alias("evidence"))
    )
    return pool_evidence(scored).withColumn("keep", col("posterior") >= threshold)


def drop_rejected(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``doc_id`` is non-null and never rejected in ``scores``."""
    rejected_ids = Lookup.computed(
        scores.filter(~col("keep")).select("doc_id"), ["doc_id"]
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("document")).dropna(
        subset="doc_id"
    )
    return rejected_ids.join(keyed_docs, "left_anti").select("document.*")
