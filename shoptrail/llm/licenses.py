"""License notice detection using a trained paragraph classifier.

A multinomial logistic regression over binary unigram and bigram features labels each paragraph with a license
family or ``unknown``. It is trained on known license texts, augmented and embedded in corpus text, and on a
bounded sample of corpus paragraphs. A held-out split calibrates the probabilities and the unknown class.
A prediction is accepted only if the paragraph also contains most of one of that family's templates.

The vocabulary is limited to the known texts, so the model is small enough to inline as a literal in one column
expression. Scanning is then a single pass over the corpus, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.frames import index_range, let, unwrap_rows, store, sanitize_text
from shoptrail.llm.license_texts import (
    COPYRIGHT_LINE,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    PROPRIETARY_LICENSE,
    UNKNOWN_LICENSE,
)
from shoptrail.session import default_settings
from shoptrail.storage import release

CLASSES = [UNKNOWN_LICENSE, *sorted(LICENSE_NAMES.keys() | LICENSE_NOTICES.keys())]
TEMPLATES = [
    (family, text)
    for family in CLASSES
    for text in LICENSE_NAMES.get(family, []) + LICENSE_NOTICES.get(family, [])
]

# Split after a line that ends a sentence or is too long to be hard-wrapped, or before a line with no words.
_PARAGRAPH_SEPARATOR_PATTERN = (
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?<=[^\n]{120}\n)|(?=[^\p{L}\p{N}\n]*+\n))"
)
_WORD_SEPARATOR_PATTERN = r"[^a-z0-9\x{C0}-\x{1FFF}]+"
_VOCABULARY_BUCKETS = 4096
_WORD_DROPOUT_RATE = 0.08
# Each example holds all n-grams of a paragraph, so a default batch of thousands of rows can take hundreds of megabytes.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "64"}


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated license classifier. Features have integer IDs, and classes follow the order of :data:`CLASSES`.

    ``slots`` is a hash table from n-gram to feature ID, bucketed by :func:`_hash_bucket`. ``weights`` has one row
    per feature. ``templates`` holds, per class, each template's ``text`` and its bigram feature IDs (``pairs``).
    """

    slots: list[dict[str, int]]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[dict[str, Any]]]


def train_license_model(
    docs: DataFrame, sample_size: int = 3000, variants: int = 12, seed: int = 0
) -> LicenseModel:
    """Fit the classifier on ``variants`` augmentations of each known text and up to ``sample_size`` corpus paragraphs.

    Sampled paragraphs are examples of the unknown class, unless they resemble a template. The corpus may be empty.
    """
    spark = docs.sparkSession
    grants = [
        (family, grant.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ]
    notices = [
        (family, text) for family, texts in LICENSE_NOTICES.items() for text in texts
    ]
    # Oversample so that each notice yields as many examples as a license name does through the grant templates.
    labelled_df = _create_labelled_df(
        spark,
        grants
        + (notices + [(UNKNOWN_LICENSE, text) for text in HARD_NEGATIVES])
        * len(GRANT_TEMPLATES),
    )

    ngrams_df = labelled_df.select(
        F.explode(_ngrams(F.col("text"))).alias("ngram")
    ).distinct()
    vocabulary = sorted(
        ngrams_df.select("ngram", _hash_bucket(F.col("ngram"))).collect()
    )
    feature_ids = {
        ngram: feature_id for feature_id, (ngram, _) in enumerate(vocabulary)
    }
    distinct_bigrams = F.array_distinct(let(_words(F.col("text")), _bigrams))
    templates = (
        _create_labelled_df(spark, TEMPLATES)
        .withColumn("pairs", distinct_bigrams)
        .collect()
    )

    negatives_df = _sample_negative_paragraphs(
        docs, [template.pairs for template in templates], sample_size, seed
    )
    examples_df = store(
        _build_training_examples(labelled_df, negatives_df, variants, seed),
        "license-examples",
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(feature_ids), "ngrams", "features", binary=True
    )
    vectorized_df = vectorizer.transform(examples_df)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    with default_settings(spark, _SMALL_BATCH_CONF):
        lr_model = estimator.fit(vectorized_df.filter("not held_out"))
        scale, shift = _calibrate(lr_model.transform(vectorized_df.filter("held_out")))
    release(negatives_df, examples_df)

    buckets: list[dict[str, int]] = [{} for _ in range(_VOCABULARY_BUCKETS)]
    for ngram, bucket in vocabulary:
        buckets[bucket][ngram] = feature_ids[ngram]
    templates_by_class: list[list[dict[str, Any]]] = [[] for _ in CLASSES]
    for label, text, bigrams in templates:
        templates_by_class[label].append(
            {"text": text, "pairs": [feature_ids[bigram] for bigram in bigrams]}
        )
    intercepts = (lr_model.interceptVector.toArray() * scale).tolist()
    intercepts[CLASSES.index(UNKNOWN_LICENSE)] += shift
    return LicenseModel(
        buckets,
        (lr_model.coefficientMatrix.toArray().T * scale).round(4).tolist(),
        intercepts,
        templates_by_class,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Classify every paragraph in ``text`` and add the following columns:

    * ``findings``: each confirmed ``paragraph`` (zero-based index) with its ``family`` and ``probability``, the
      closest ``template`` in that family, and ``similarity``, the fraction of the template's bigrams it contains;
    * ``license_families``: the distinct families found, sorted;
    * ``license_family``: the family of the most probable finding, or ``unknown`` if there are none. Any license
      takes precedence over a proprietary notice, and ties go to the earlier paragraph.

    A paragraph has at most one family. Null and empty texts have no findings; duplicate rows get identical findings.
    """

    def classify(paragraph: Column, index: Column) -> Column:
        return let(
            _extract_features(paragraph, model),
            lambda features: _classify_paragraph(
                index, features, model, min_probability
            ),
        )

    findings = F.filter(
        F.transform(_split_paragraphs(), classify),
        lambda finding: finding.similarity >= min_similarity,
    )
    sort_keys = F.transform(
        "findings",
        lambda finding: F.struct(
            finding.family == PROPRIETARY_LICENSE,
            -finding.probability,
            finding.paragraph,
            finding.family.alias("family"),
        ),
    )
    summary_columns = {
        "license_family": F.coalesce(
            F.array_min(sort_keys).family, F.lit(UNKNOWN_LICENSE)
        ),
        "license_families": F.sort_array(F.array_distinct("findings.family")),
    }
    # The explode stops Spark from inlining the whole classifier into every filter and column that references it.
    scanned_df = docs.select(
        F.struct("*").alias("input"), F.explode(F.array(findings)).alias("findings")
    )
    return unwrap_rows(
        scanned_df.withColumns(summary_columns), *summary_columns, "findings"
    )


def _typed_literal(value: Any, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _create_labelled_df(
    spark: SparkSession, labelled_texts: list[tuple[str, str]]
) -> DataFrame:
    rows = [
        {"label": CLASSES.index(family), "text": text}
        for family, text in labelled_texts
    ]
    return spark.range(0, 1, 1, 1).select(
        F.inline(_typed_literal(rows, "array<struct<label: int, text: string>>"))
    )


def _split_paragraphs() -> Column:
    return F.split(sanitize_text(), _PARAGRAPH_SEPARATOR_PATTERN)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_SEPARATOR_PATTERN), "")


def _bigrams(words: Column) -> Column:
    return F.transform(
        index_range(F.size(words) - 1),
        lambda i: F.concat(words[i], F.lit(" "), words[i + 1]),
    )


def _ngrams(text: Column) -> Column:
    return let(_words(text), lambda words: F.concat(words, _bigrams(words)))


def _hash_bucket(ngram: Column) -> Column:
    return F.hash(ngram).bitwiseAND(_VOCABULARY_BUCKETS - 1)


def _extract_features(paragraph: Column, model: LicenseModel) -> Column:
    """Return a paragraph's distinct feature IDs. Spark map lookups are linear scans, hence the many small maps."""
    buckets = _typed_literal(model.slots, "array<map<string, int>>")
    return F.array_compact(
        F.array_distinct(
            F.transform(
                _ngrams(paragraph), lambda ngram: buckets[_hash_bucket(ngram)][ngram]
            )
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _containment_score(template: Column, paragraph: Column) -> Column:
    return F.size(F.array_intersect(template, paragraph)) / F.size(template)


def _classify_paragraph(
    paragraph_index: Column,
    features: Column,
    model: LicenseModel,
    min_probability: float,
) -> Column:
    """Return the predicted family and its closest template, or null if unknown or below ``min_probability``."""
    weights = _typed_literal(model.weights, "array<array<double>>")
    templates = _typed_literal(
        model.templates, "array<array<struct<text: string, pairs: array<int>>>>"
    )

    def select_finding(logits: Column, max_logit: Column) -> Column:
        predicted_label = F.array_position(logits, max_logit).cast("int") - 1
        probability = 1 / _array_sum(
            F.transform(logits, lambda logit: F.exp(logit - max_logit))
        )

        def score_template(template: Column) -> Column:
            return F.struct(
                paragraph_index.alias("paragraph"),
                F.lit(CLASSES)[predicted_label].alias("family"),
                probability.alias("probability"),
                _containment_score(template.pairs, features).alias("similarity"),
                template.text.alias("template"),
            )

        is_license = (predicted_label != CLASSES.index(UNKNOWN_LICENSE)) & (
            probability >= min_probability
        )
        return F.when(
            is_license,
            F.array_max(F.transform(templates[predicted_label], score_template)),
        )

    return F.aggregate(
        features,
        _typed_literal(model.intercepts, "array<double>"),
        lambda logits, feature: F.zip_with(
            logits, weights[feature], lambda logit, weight: logit + weight
        ),
        lambda logits: let(
            F.array_max(logits), lambda max_logit: select_finding(logits, max_logit)
        ),
    )


def _sample_negative_paragraphs(
    docs: DataFrame, template_bigrams: list[list[str]], sample_size: int, seed: int
) -> DataFrame:
    """Sample and number up to ``sample_size`` distinct paragraphs that resemble no template, one per sampled document."""
    doc_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    sampled_df = docs.filter(
        F.pmod(doc_hash, F.lit(max(1, docs.count() // sample_size))) == 0
    )
    paragraph = let(
        _split_paragraphs(),
        lambda paragraphs: paragraphs[F.pmod(F.hash(doc_hash), F.size(paragraphs))],
    )
    candidates_df = (
        sampled_df.select(paragraph.alias("text"))
        .distinct()
        .orderBy(F.xxhash64("text"), "text")
        .limit(sample_size)
    )
    templates = _typed_literal(template_bigrams, "array<array<string>>")
    resembles_template = let(
        _ngrams(F.col("text")),
        lambda ngrams: F.exists(
            templates, lambda bigrams: _containment_score(bigrams, ngrams) >= 0.5
        ),
    )
    row_index = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("text")) - 1
    return store(
        candidates_df.filter(~resembles_template).withColumn("number", row_index),
        "license-background",
    )


def _build_training_examples(
    labelled_df: DataFrame, negatives_df: DataFrame, variants: int, seed: int
) -> DataFrame:
    """Build ``label, ngrams, held_out`` rows from the negatives and the labelled texts.

    The labelled texts are augmented with word dropout and prepended context.
    """

    def hash_uniform(*salts: Column) -> Column:
        return F.pmod(F.xxhash64("draw", *salts), F.lit(1000)) / 1000

    augmented_df = labelled_df.withColumn("entry", F.monotonically_increasing_id())
    augmented_df = augmented_df.withColumn(
        "variant", F.explode(index_range(F.lit(variants)))
    )
    augmented_df = augmented_df.withColumn(
        "draw", F.xxhash64("entry", "variant", F.lit(seed))
    )
    context_index = F.when(
        hash_uniform(F.lit("context")) < 0.5,
        F.pmod("draw", F.lit(max(1, negatives_df.count()))),
    )
    contexts_df = negatives_df.withColumnRenamed("text", "context")
    augmented_df = augmented_df.withColumn("number", context_index).join(
        contexts_df, "number", "left"
    )
    header = F.when(
        (F.col("label") != CLASSES.index(UNKNOWN_LICENSE))
        & (hash_uniform(F.lit("header")) < 0.2),
        COPYRIGHT_LINE,
    )
    words = F.filter(
        _words(F.col("text")), lambda _, i: hash_uniform(i) >= _WORD_DROPOUT_RATE
    )
    texts_df = augmented_df.select(
        "label", F.concat_ws(" ", "context", header, words).alias("text")
    ).unionByName(
        negatives_df.select(
            F.lit(CLASSES.index(UNKNOWN_LICENSE)).alias("label"), "text"
        )
    )
    is_held_out = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(5)) == 0
    return texts_df.select(
        "label", _ngrams(F.col("text")).alias("ngrams"), is_held_out.alias("held_out")
    )


def _calibrate(predictions_df: DataFrame) -> tuple[float, float]:
    """Grid search for the logit scale and the unknown-class logit shift that minimize log loss."""
    grid = [
        {"scale": 2 ** (step / 4), "shift": shift / 2}
        for step in range(-4, 5)
        for shift in range(-6, 7)
    ]
    trials_df = predictions_df.select(
        "label", vector_to_array("rawPrediction").alias("logits")
    ).select(
        "*",
        F.inline(_typed_literal(grid, "array<struct<scale: double, shift: double>>")),
    )

    def adjust_logit(logit: Column, label: Column) -> Column:
        return logit * F.col("scale") + F.when(
            label == CLASSES.index(UNKNOWN_LICENSE), F.col("shift")
        ).otherwise(0)

    def log_loss(logits: Column) -> Column:
        return F.ln(
            _array_sum(
                F.transform(logits, lambda logit: F.exp(logit - logits[F.col("label")]))
            )
        )

    losses_df = trials_df.groupBy("scale", "shift").agg(
        F.sum(let(F.transform("logits", adjust_logit), log_loss)).alias("loss")
    )
    best_params = losses_df.orderBy("loss", "scale", "shift").first()
    return best_params.scale, best_params.shift
