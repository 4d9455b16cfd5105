"""Licence detection: a classifier flags paragraphs, and template matching confirms the families.

Every paragraph is scored by a logistic regression on word unigrams and bigrams. It is trained on
augmented templates and, for the ``unknown`` class, on a bounded sample of corpus paragraphs plus
hard negatives and unlisted licences. Scoring runs entirely in the JVM.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise, product
from random import Random

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.llm.documents import document_sample_key, tokenize_words
from eventstate.llm.license_templates import (
    CITATION_TEMPLATES,
    FAMILIES,
    HARD_NEGATIVES,
    UNLISTED_NAMES,
    VERSIONS,
    LicenseFamily,
)
from eventstate.sources.scratch import Staged
from eventstate.sources.tables import create_dataframe

UNKNOWN = "unknown"
MIN_OVERLAP = 0.8
# A newline ends a paragraph only after a sentence or an empty line; otherwise it is a line wrap.
_PARAGRAPH_END = r"\n(?<=[.!?\n]\r?\n)"
_NUM_FOLDS = 5
_TEMPLATE_SCHEMA = (
    "label: int, pairs: array<string>, rivals: array<int>, mask: string, cue: string"
)


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier. Class 0 is ``unknown``, followed by the ``families`` in order.

    Probabilities are calibrated on held-out examples: ``unknown_bias`` is added to the logit of
    class 0, and all logits are divided by ``temperature``.
    """

    families: Mapping[str, LicenseFamily]
    vocabulary: CountVectorizerModel
    classifier: LogisticRegressionModel
    temperature: float
    unknown_bias: float

    def probabilities(self, logits: Column) -> Column:
        def softmax_weight(logit: Column, label: Column) -> Column:
            shifted = logit + F.when(label == 0, self.unknown_bias).otherwise(0)
            return F.exp((shifted - F.array_max(logits)) / self.temperature)

        weights = F.transform(logits, softmax_weight)
        total = F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)
        return F.transform(weights, lambda weight: weight / total)


def train_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    sample_paragraphs: int = 1_000,
    sample_chars: int = 2_000,
    examples_per_family: int = 200,
) -> LicenseModel:
    """Train a classifier on synthetic licence statements, with negatives sampled from ``docs``.

    The sample takes one paragraph, truncated to ``sample_chars``, from each of up to
    ``sample_paragraphs`` documents, and excludes paragraphs that match a template. If the corpus
    is empty, only synthetic examples are used.
    """
    paragraphs = F.split(F.make_valid_utf8("text"), _PARAGRAPH_END)
    sampled_paragraph = F.get(paragraphs, F.pmod(F.hash("text"), F.size(paragraphs)))
    is_sampled = document_sample_key() <= 2 * sample_paragraphs / max(docs.count(), 1)
    sampled_df = docs.filter(F.isnotnull("text") & is_sampled).select(
        document_sample_key().alias("lot"),
        F.left(sampled_paragraph, F.lit(sample_chars)).alias("text"),
    )
    templates = [
        bigrams for family in families.values() for bigrams in _template_bigrams(family)
    ]
    negatives = [
        text
        for _, text in sampled_df.orderBy("lot").limit(sample_paragraphs).collect()
        if not _matches_any_template(_word_bigrams(text), templates)
    ]
    generated = _generate_training_examples(families, negatives, examples_per_family)
    rows = [
        (label, text, i % _NUM_FOLDS == 0) for i, (label, text) in enumerate(generated)
    ]
    examples_df = create_dataframe(
        docs.sparkSession, rows, "label int, paragraph string, held_out boolean"
    )
    with Staged(_with_terms(examples_df.repartition(1))) as examples:
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="features", minDF=4, binary=True
        )
        vocabulary = vectorizer.fit(examples.rows.filter("label > 0 AND NOT held_out"))
        features_df = vocabulary.transform(examples.rows)
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False
        )
        classifier = estimator.setMaxIter(40).fit(features_df.filter("NOT held_out"))
        held_out_df = classifier.transform(features_df.filter("held_out"))
        scored_rows = held_out_df.select(
            "label", vector_to_array(F.col("rawPrediction"))
        ).collect()
    temperature, bias = calibrate(*map(np.array, zip(*scored_rows, strict=True)))
    classifier.setThresholds([math.exp(-bias), *[1.0] * len(families)])
    return LicenseModel(families, vocabulary, classifier, temperature, bias)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Return one row per detected family for each paragraph classified as a licence statement.

    The detected families are the most probable one plus any others that are confirmed. Each row has
    ``doc_id``, the paragraph's zero-based ``position``, the ``family``, its ``probability`` (the
    probability mass is split among a paragraph's families) and the ``unknown_probability``.
    ``overlap`` is the fraction of a template's bigrams found in the paragraph, for the family's
    best-matching template. A finding is ``confirmed`` if that is at least ``min_overlap``, unless
    the words occur only as part of another family's template, such as "CC BY" in "CC BY-NC".

    Null and empty texts produce no rows, paragraphs are never truncated, and duplicate input rows
    produce duplicate findings. Other columns are ignored.
    """
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_END)).alias(
        "position", "paragraph"
    )
    features_df = model.vocabulary.transform(
        _with_terms(docs.select("doc_id", paragraphs))
    )
    # Use a generator instead of a filter: predicate pushdown would recompute the features.
    known_label = F.explode(F.array_remove(F.array(F.col("prediction").cast("int")), 0))
    candidates_df = model.classifier.transform(features_df).withColumn(
        "label", known_label
    )
    scored_df = candidates_df.withColumn(
        "scores", vector_to_array(F.col("rawPrediction"))
    )
    calibrated_df = scored_df.withColumn(
        "chances", model.probabilities(F.col("scores"))
    )

    matched_df = _match_families(
        calibrated_df, _build_templates(model.families, min_overlap), min_overlap
    )
    return matched_df.select(
        "doc_id",
        "position",
        F.lit([UNKNOWN, *model.families])[F.col("found.label")].alias("family"),
        F.get("chances", F.col("found.label")).alias("probability"),
        F.get("chances", 0).alias("unknown_probability"),
        "found.overlap",
        "found.confirmed",
    )


def detect_document_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the confirmed ``licenses`` and all ``findings`` per ``doc_id``, including null."""
    scanned_df = scan_licenses(docs, model)
    findings_df = scanned_df.select(
        "doc_id", F.struct(*scanned_df.drop("doc_id").columns).alias("finding")
    )
    confirmed_family = F.when(F.col("finding.confirmed"), F.col("finding.family"))
    all_docs_df = findings_df.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    return all_docs_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(confirmed_family)).alias("licenses"),
        F.sort_array(F.collect_set("finding")).alias("findings"),
    )


def calibrate(labels: np.ndarray, logits: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and class-0 bias that minimize cross-entropy on ``labels``.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on perfectly separated data.
    """
    smoothing = 1 / (len(labels) / logits.shape[1] + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def loss(params: tuple[float, float]) -> float:
        scaled = (logits + params[1] * np.eye(logits.shape[1])[0]) / params[0]
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).mean()

    grid = product(np.geomspace(0.25, 4, 17).tolist(), np.linspace(-3, 3, 25).tolist())
    return min(grid, key=loss)


def _with_terms(paragraphs_df: DataFrame) -> DataFrame:
    normalized = F.replace(F.lower("paragraph"), F.lit("licence"), F.lit("license"))
    tokenized_df = paragraphs_df.withColumn("words", tokenize_words(normalized))
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized_df)
    return bigrams_df.withColumn("terms", F.concat("words", "pairs"))


def _match_families(
    paragraphs_df: DataFrame, templates: list[dict], min_overlap: float
) -> DataFrame:
    """Explode paragraphs into one row per predicted or confirmed family, stored in ``found``."""
    templates_col = F.from_json(
        F.lit(json.dumps(templates)), f"array<struct<{_TEMPLATE_SCHEMA}>>"
    )
    known_bigrams = F.lit(
        sorted({bigram for template in templates for bigram in template["pairs"]})
    )
    padded_text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias(
        "wording"
    )
    matched_bigrams = F.array_intersect("pairs", known_bigrams).alias("held")

    def match_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(template["pairs"], "held")) / F.size(
            template["pairs"]
        )
        remaining_text = F.regexp_replace("wording", template["mask"], F.lit(" -"))
        is_unambiguous = (overlap >= min_overlap) & F.regexp_like(
            remaining_text, template["cue"]
        )
        fields = (template[name].alias(name) for name in ("label", "rivals"))
        return F.struct(
            *fields, overlap.alias("share"), is_unambiguous.alias("is_clear")
        )

    def is_confirmed(match: Column) -> Column:
        # Fall back to the classifier's prediction when the text cannot disambiguate templates.
        is_overridden = F.exists(
            match["rivals"], lambda i: F.get("matches", i)["is_clear"]
        )
        is_predicted = (match["label"] == F.col("label")) & (
            match["share"] >= min_overlap
        )
        return match["is_clear"] | is_predicted & ~is_overridden

    def evaluate_family(label: Column) -> Column:
        matches = F.filter("matches", lambda match: match["label"] == label)
        overlap = F.array_max(matches["share"]).alias("overlap")
        return F.struct(
            label.alias("label"),
            overlap,
            F.exists(matches, is_confirmed).alias("confirmed"),
        )

    families = F.transform(F.sequence(F.lit(1), F.size("chances") - 1), evaluate_family)
    detected = F.filter(
        families,
        lambda family: family["confirmed"] | (family["label"] == F.col("label")),
    )
    # Generators ensure these expressions are evaluated once per paragraph, not once per template.
    return (
        paragraphs_df.select(
            "*", F.inline(F.array(F.struct(padded_text, matched_bigrams)))
        )
        .withColumn(
            "matches", F.explode(F.array(F.transform(templates_col, match_template)))
        )
        .withColumn("found", F.explode(detected))
    )


def _build_templates(
    families: Mapping[str, LicenseFamily], min_overlap: float
) -> list[dict]:
    """Build a match spec for each licence name and notice.

    ``rivals`` indexes the conflicting templates of other families, whose text would also match this
    one. A match is unambiguous if the ``cue`` regex still matches after ``mask`` removes that text.
    The cue matches any bigram absent from the conflicting templates, falling back to any of this
    template's bigrams if there are none.
    """
    templates = [
        (label, " ".join(_tokenize(text)), bigrams)
        for label, family in enumerate(families.values(), 1)
        for text in family.names + family.notices
        if (bigrams := _word_bigrams(text))
    ]

    def build_pattern(phrases: Iterable[str]) -> str:
        return f" (?:{'|'.join(sorted(phrases, reverse=True))})(?= )"

    def build_spec(label: int, bigrams: set[str]) -> dict:
        conflicts = [
            i
            for i, (other_label, _, other_bigrams) in enumerate(templates)
            if other_label != label
            and len(bigrams & other_bigrams) / len(bigrams) >= min_overlap
        ]
        mask = build_pattern(templates[i][1] for i in conflicts)
        cue = build_pattern(
            bigrams.difference(*(templates[i][2] for i in conflicts)) or bigrams
        )
        return {
            "label": label,
            "pairs": sorted(bigrams),
            "rivals": conflicts,
            "mask": mask,
            "cue": cue,
        }

    return [build_spec(label, bigrams) for label, _, bigrams in templates]


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def _word_bigrams(text: str) -> set[str]:
    return set(map(" ".join, pairwise(_tokenize(text))))


def _template_bigrams(family: LicenseFamily) -> list[list[str]]:
    return [
        sorted(bigrams)
        for text in family.names + family.notices
        if (bigrams := _word_bigrams(text))
    ]


def _matches_any_template(bigrams: set[str], templates: list[list[str]]) -> bool:
    return any(
        len(bigrams.intersection(template)) >= MIN_OVERLAP * len(template)
        for template in templates
    )


def _generate_training_examples(
    families: Mapping[str, LicenseFamily],
    negatives: list[str],
    examples_per_family: int,
) -> Iterator[tuple[int, str]]:
    """Yield ``(label, paragraph)`` training examples.

    About half of the statements are prefixed with corpus text, so that the model learns to detect
    them within unrelated prose.
    """
    rng = Random(0)

    def make_citation(name: str) -> str:
        return rng.choice(CITATION_TEMPLATES).format(name + rng.choice(VERSIONS))

    def drop_random_words(notice: str) -> str:
        words = notice.split()
        dropped = rng.sample(range(len(words)), rng.randint(0, len(words) // 8))
        return " ".join(word for i, word in enumerate(words) if i not in dropped)

    def maybe_add_context(statement: str) -> str:
        is_embedded = negatives and rng.random() < 0.5
        return f"{rng.choice(negatives)} {statement}" if is_embedded else statement

    yield from ((0, text) for text in ["", *negatives])
    for _ in range(examples_per_family):
        yield 0, maybe_add_context(rng.choice(HARD_NEGATIVES))
        yield 0, maybe_add_context(make_citation(rng.choice(UNLISTED_NAMES)))
    for label, family in enumerate(families.values(), 1):
        for text in rng.choices(family.names + family.notices, k=examples_per_family):
            yield label, maybe_add_context(
                make_citation(text) if text in family.names else drop_random_words(text)
            )
