"""URL filtering: explicit host and path rules first, gradient-boosted trees for all other URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.learning.training import SCORE_DIGITS, Examples
from rollcall.operators.relational import join_lookup, drop_nulls
from rollcall.session import configure
from rollcall.sources.scratch import materialize, materialize_and_measure

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
SUFFIX_COLUMNS = ("host_suffix", "path_suffix")
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_URL_COUNT = 20


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees over lexical URL features.

    If the training labels have only one class, ``trees`` is None and every URL scores ``base_rate``.
    """

    trees: GBTClassificationModel | None
    suffix_statistics: DataFrame
    base_rate: float

    def score(self, urls: DataFrame) -> DataFrame:
        """Add a ``block_score`` column in [0, 1] to rows with ``url``, ``host`` and ``path``."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.base_rate))
        scored = self.trees.transform(
            _with_features(urls, self.suffix_statistics, self.base_rate)
        )
        score = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
        return scored.select(*urls.columns, score.alias("block_score"))


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 200_000,
    trees: int = 15,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a model on rows of ``url`` and ``label`` (1 for block, 0 for allow).

    Rows with a null label are ignored. Suffix statistics cover all labelled URLs; the trees are
    fitted on a pseudo-random sample of at most ``max_examples`` of them.
    """
    configure(labelled_urls.sparkSession)
    urls, metrics = materialize_and_measure(
        drop_nulls(labelled_urls, "label").select(
            F.col("label").cast("int"), *_parse_url_parts()
        ),
        base_rate=F.coalesce(F.avg("label"), F.lit(0.0)),
    )
    base_rate = metrics["base_rate"]
    block_rate = (F.sum("label") + PRIOR_URL_COUNT * base_rate) / (
        F.count("*") + PRIOR_URL_COUNT
    )
    suffix_stats = materialize(
        urls.withColumns(_extract_suffixes())
        .unpivot("label", list(SUFFIX_COLUMNS), "part", "suffix")
        .groupBy("part", "suffix")
        .agg(F.array(block_rate, F.log1p(F.count("*"))).alias("statistics"))
    )
    if base_rate in (0, 1):
        return UrlModel(None, suffix_stats, base_rate)

    sample = urls.orderBy(F.xxhash64(F.lit(seed), "url"), "label").limit(max_examples)
    features_df = _with_features(sample, suffix_stats, base_rate)
    examples = Examples.of(
        features_df.select("label", vector_to_array("features").alias("values"))
    )
    classifier = GBTClassifier(
        weightCol="weight", maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    gbt_model = classifier.fit(
        examples.arranged().withColumn("features", array_to_vector("values"))
    )
    return UrlModel(gbt_model, suffix_stats, base_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches,
    ``rule`` is null and the URL is blocked when its score is at least ``threshold``. A URL that is
    null or has no ``://`` gets an empty host and path and is scored as usual. Duplicate rows are
    preserved.
    """
    output_columns = ["host", "path", "rule", "verdict", "block_score"]
    pages = pages.drop(*output_columns)
    scored = model.score(
        pages.select(F.struct(pages["*"]).alias("page"), *_parse_url_parts())
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    model_decision = F.struct(
        F.lit(None).cast("string").alias("rule"),
        F.when(F.col("block_score") >= threshold, BLOCK)
        .otherwise(ALLOW)
        .alias("verdict"),
    )
    classified = scored.withColumn(
        "decision", F.coalesce(*map(_evaluate_rule, sorted_rules), model_decision)
    )
    return classified.select("page.*", "host", "path", "decision.*", "block_score")


def _evaluate_rule(rule: UrlRule) -> Column:
    host = F.col("host")
    matches_host = (host == rule.host) | host.endswith(f".{rule.host}")
    decision = F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(matches_host & F.col("path").startswith(rule.path), decision)


def _parse_url_parts() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    return [url.alias("url"), host.alias("host"), path.alias("path")]


def _extract_suffixes() -> dict[str, Column]:
    """Return expressions for the host's top-level domain and the path's file extension."""
    tld = F.substring_index(F.substring_index("host", ".", -1), ":", 1)
    extension = F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)
    return dict(zip(SUFFIX_COLUMNS, (tld, extension)))


def lexical_features() -> dict[str, Column]:
    """Return the features derived from ``url``, ``host`` and ``path``, excluding suffix statistics."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "parameters": count_matches(query, r"[^&]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character, or 0 for an empty string."""

    def add_char_entropy(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(text, char)) / F.length(text)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_char_entropy
    )
    return F.coalesce(F.when(text != "", entropy), F.lit(0.0))


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, base_rate: float
) -> DataFrame:
    urls = urls.withColumns(_extract_suffixes())
    feature_arrays = [
        F.array(*(feature.cast("double") for feature in lexical_features().values()))
    ]
    for suffix_col in SUFFIX_COLUMNS:
        lookup = suffix_stats.filter(F.col("part") == suffix_col).select(
            "suffix", "statistics"
        )
        urls = join_lookup(
            urls, lookup.toDF(suffix_col, f"of_{suffix_col}"), suffix_col
        )
        feature_arrays.append(F.coalesce(f"of_{suffix_col}", F.lit([base_rate, 0.0])))
    return urls.withColumn("features", array_to_vector(F.concat(*feature_arrays)))
