"""Detects and redacts PII using weak supervision, with no hand-labelled spans.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The first
pass over the corpus counts each combination of votes and features; the number of possible
combinations is fixed. Expectation-maximisation on these counts estimates the labelers' accuracies,
and the resulting soft labels train a logistic span classifier, which the second pass applies.

Both passes use only built-in Spark functions, row by row. No text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import configure_for_text, sanitized_text
from rollcall.llm.expressions import let, prefix_scan
from rollcall.llm.label_model import estimate_accuracies, fit_logistic
from rollcall.llm.pii_labelers import (
    CONTEXT_CHARS,
    DETECTORS,
    PII_TYPES,
    LABELERS,
    Detector,
)
from rollcall.session import once_per_application

LENGTH_CLASSES, DIGIT_CLASSES = 7, 4
# Cardinality of each span feature: PII type, each labeler's vote, whether any vote is positive,
# length bucket and digit ratio bucket.
FEATURE_CARDINALITIES = (
    len(PII_TYPES),
    *[3] * len(LABELERS),
    2,
    LENGTH_CLASSES,
    DIGIT_CLASSES,
)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights per feature value, and the underlying accuracies by PII type and labeler.

    ``threshold`` is above 0.5 so that a tie between two equally accurate labelers does not add a
    span.
    """

    weights: Sequence[Sequence[float]]
    accuracies: dict[str, dict[str, float]]
    threshold: float = 0.6

    def probability(self, features: Column) -> Column:
        logit = sum(
            F.lit(list(values))[features[i]] for i, values in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-logit))


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on all candidate spans in ``docs``, treating those with no positive vote as negatives.

    One pseudo-observation per PII type and single-labeler vote acts as a prior for patterns missing
    from the corpus, so an empty corpus yields a classifier that trusts all labelers equally.
    """
    configure_for_text(docs.sparkSession)
    candidates = docs.select(
        F.explode(_find_candidate_spans()["traits"]).alias("traits")
    )
    pattern_counts = sorted(candidates.groupBy("traits").count().collect())
    pattern_counts += [(prior, 1) for prior in _build_prior_features()]
    features, counts = (np.array(column) for column in zip(*pattern_counts))
    votes = features[:, 1 : 1 + len(LABELERS)] - 1

    accuracies = {}
    soft_labels = np.zeros(len(pattern_counts))
    for type_id, pii_type in enumerate(PII_TYPES):
        type_mask = features[:, 0] == type_id
        estimates, soft_labels[type_mask] = estimate_accuracies(
            votes[type_mask], counts[type_mask]
        )
        accuracies[pii_type] = dict(zip(LABELERS, estimates.tolist()))
    soft_labels *= (votes > 0).any(axis=1)

    one_hot = np.hstack(
        [
            np.eye(cardinality)[feature]
            for cardinality, feature in zip(FEATURE_CARDINALITIES, features.T)
        ]
    )
    weights = np.split(
        fit_logistic(one_hot, soft_labels, counts),
        np.cumsum(FEATURE_CARDINALITIES)[:-1],
    )
    return SpanClassifier([part.tolist() for part in weights], accuracies)


def find_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``spans``: structs of ``kind``, ``start``, ``end``, ``is_base`` and ``probability``.

    Offsets are in code points, end-exclusive. Spans are sorted in ``PII_TYPES`` order, then by
    start. Base spans (valid emails, IP addresses, card numbers and international phone numbers) are
    kept regardless of the classifier's score. Other spans are dropped if contained in another span.
    Null or empty texts have no spans.
    """

    def with_sort_key(span: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("start", "end", "is_base", "probability")
        )
        type_id = span["traits"][0]
        return F.struct(
            type_id,
            F.struct(F.lit([*PII_TYPES])[type_id].alias("kind"), *fields).alias("span"),
        )

    sorted_spans = F.sort_array(
        F.transform(_filter_accepted_spans(classifier), with_sort_key)
    )
    return docs.withColumn("spans", sorted_spans["span"])


def redact_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``. Null texts stay null.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def replace_spans(data: Column, spans: Column, ends: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            prefix = F.substring(
                data, prev_end + 1, span["byte_start"] - prev_end
            ).cast("string")
            placeholder = F.lit([f"[{pii_type.upper()}]" for pii_type in PII_TYPES])[
                span["traits"][0]
            ]
            return F.when(span["byte_start"] >= prev_end, F.concat(prefix, placeholder))

        suffix = F.substring(
            data, F.coalesce(F.array_max(ends), F.lit(0)) + 1, F.length(data)
        )
        return F.concat(
            F.array_join(F.transform(spans, render_span), ""), suffix.cast("string")
        )

    def redact_text(spans: Column) -> Column:
        # Binary values can be sliced at any offset directly; strings are scanned from the start.
        data = sanitized_text().cast("binary")
        ends = prefix_scan(spans["byte_end"], F.greatest)
        redacted = let(
            data,
            lambda raw: let(ends, lambda max_ends: replace_spans(raw, spans, max_ends)),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn("text", let(_filter_accepted_spans(classifier), redact_text))


def _build_prior_features() -> list[list[int]]:
    """Build no-vote and single-vote feature vectors per PII type, cycling through shape buckets."""
    single_votes = np.eye(len(LABELERS), dtype=int)
    patterns = [np.zeros(len(LABELERS), int), *single_votes, *-single_votes]
    return [
        [
            type_id,
            *(votes + 1),
            int(votes.max() > 0),
            (type_id + i) % LENGTH_CLASSES,
            i % DIGIT_CLASSES,
        ]
        for type_id in range(len(PII_TYPES))
        for i, votes in enumerate(patterns)
    ]


def _filter_accepted_spans(classifier: SpanClassifier) -> Column:
    """Return the accepted spans of ``text``, sorted by start and then by descending length."""

    def score_span(span: Column) -> Column:
        scored = span.withField("probability", classifier.probability(span["traits"]))
        return F.struct(
            span["start"], -span["end"], ~span["is_base"], scored.alias("span")
        )

    def drop_nested_spans(spans: Column, ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["is_base"] | (
                span["end"] > F.coalesce(F.get(ends, i - 1), F.lit(0))
            )

        return F.filter(spans, should_keep)

    accepted = F.filter(
        F.sort_array(F.transform(_find_candidate_spans(), score_span))["span"],
        lambda span: span["is_base"] | (span["probability"] > classifier.threshold),
    )
    return let(
        accepted,
        lambda spans: let(
            prefix_scan(spans["end"], F.greatest),
            lambda ends: drop_nested_spans(spans, ends),
        ),
    )


@once_per_application
def _find_candidate_spans() -> Column:
    """Return all candidate spans of ``text``, skipping detectors whose trigger does not match."""

    def run_detectors(text: Column) -> Column:
        candidates = []
        for trigger in dict.fromkeys(detector.trigger for detector in DETECTORS):
            spans = [
                _detect_spans(text, detector)
                for detector in DETECTORS
                if detector.trigger == trigger
            ]
            candidates.append(
                F.when(text.rlike(trigger), F.concat(*spans)).otherwise(F.array())
            )
        return F.concat(*candidates)

    return let(sanitized_text(), run_detectors)


def _detect_spans(text: Column, detector: Detector) -> Column:
    """Return a detector's spans, with offsets derived from the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def end_offsets(length_fn) -> Column:
            return prefix_scan(
                F.transform(matches, lambda v, i: length_fn(gaps[i]) + length_fn(v)),
                add,
            )

        def build_span(ends: Column, i: Column) -> Column:
            value = matches[i]
            context = F.array(
                F.right(gaps[i], F.lit(CONTEXT_CHARS)), F.left(gaps[i + 1], F.lit(1))
            )
            votes = let(context, lambda ctx: detector.votes(value, ctx[0], ctx[1]))
            return F.struct(
                (ends["chars"] - F.length(value)).alias("start"),
                ends["chars"].alias("end"),
                (ends["bytes"] - F.octet_length(value)).alias("byte_start"),
                ends["bytes"].alias("byte_end"),
                (F.lit(detector.is_base) & detector.is_valid(value)).alias("is_base"),
                let(
                    votes,
                    lambda span_votes: _build_span_features(
                        detector.kind, value, span_votes
                    ),
                ).alias("traits"),
            )

        offset_cols = end_offsets(F.length).alias("chars"), end_offsets(
            F.octet_length
        ).alias("bytes")
        return F.transform(F.arrays_zip(*offset_cols), build_span)

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), matches_to_spans)


def _build_span_features(pii_type: str, value: Column, votes: Column) -> Column:
    digit_ratio = F.regexp_count(value, F.lit("[0-9]")) / F.length(value)
    derived_features = [
        F.array_max(votes) > 0,
        F.least(F.floor(F.log2(F.length(value))), F.lit(LENGTH_CLASSES - 1)),
        F.ceil(digit_ratio * (DIGIT_CLASSES - 1)),
    ]
    return F.concat(
        F.lit([PII_TYPES.index(pii_type)]),
        F.transform(votes, lambda vote: vote + 1),
        F.array(*(feature.cast("int") for feature in derived_features)),
    )
