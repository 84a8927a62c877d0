"""Licence notice detection with a trained paragraph classifier, using only SQL expressions.

A multinomial logistic regression on word unigrams and bigrams predicts each paragraph's licence
family, or unknown. Positive examples are templates augmented with word dropout and corpus text;
negative examples include hard negatives and the corpus text itself. A held-out set then calibrates
the temperature and the unknown-class bias. A prediction is confirmed only if the paragraph contains
most of a template of that family.

The model is embedded in the plan as a literal, with its size bounded by the templates, so no text
is shuffled.
"""

import itertools
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    desc,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    split,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from beatwatch.functions.columns import evaluate_once
from beatwatch.llm import frames
from beatwatch.llm.licence_texts import HARD_NEGATIVES, LICENCE_KEYWORDS, TEMPLATES
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.materialize import checkpoint_with_stats

UNKNOWN = "unknown"

# Digits are separators too, since the version number does not affect the licence family.
_SEPARATORS = r"[\x00-@\[-`{-\xBF\u2010-\u2027]+"

# Matches any line break except a soft wrap: a break after a line of 30 to 100 characters with no
# terminal punctuation, followed by a line of at most 100 characters.
_HARD_BREAK = r"\n(?:(?<![^\n]{29}[^\n.!?]\n)|(?<=[^\n]{101}\n)|(?=[^\n]{101}))"

# Data augmentation: variants per seed text, word dropout rate and number of context words added.
_VARIANTS, _WEAR, _CONTEXT_WORDS = 60, 0.12, 12
_HELD_OUT_EVERY, _SCATTERED_EVERY = 4, 5

_TEMPERATURES = [0.4, 0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenceModel:
    """Linear model over ``classes``. Each logit is an intercept plus the matched n-gram weights."""

    templates: Mapping[str, Sequence[str]]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]

    @property
    def classes(self) -> list[str]:
        return [UNKNOWN, *self.templates]

    def logits(self, ngrams: Column) -> Column:
        """Compute class logits. Weights are hash-bucketed because Spark map lookups are linear."""
        buckets = [{} for _ in range(len(self.weights) + 1)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = list(weights)
        weight_table = frames.nested_literal(
            buckets, "array<map<string, array<double>>>"
        )

        def lookup_weights(ngram: Column) -> Column:
            return try_element_at(
                get(weight_table, (crc32(ngram) % len(buckets)).cast("int")), ngram
            )

        return aggregate(
            array_compact(transform(ngrams, lookup_weights)),
            frames.nested_literal(list(self.intercepts), "array<double>"),
            lambda acc, ngram_weights: zip_with(acc, ngram_weights, lambda x, y: x + y),
        )


def train_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_background: int = 2000,
) -> LicenceModel:
    """Fit and calibrate the classifier.

    ``max_background`` caps the number of paragraphs, sampled by hash from the whole corpus, that
    serve as negative examples. Paragraphs that share a trigram with a template are excluded.
    """
    examples = checkpoint_with_stats(
        _build_training_examples(docs, templates, hard_negatives, max_background)
    ).compact
    seed_texts = itertools.chain(hard_negatives, *templates.values())
    vocabulary = sorted(
        {
            ngram
            for text in seed_texts
            for n in (1, 2)
            for ngram in _extract_text_ngrams(text, n)
        }
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.2,
        standardization=False,
        maxIter=40,
    ).fit(vectorizer.transform(examples.filter("NOT held_out")))

    ngram_coefs = zip(vocabulary, lr_model.coefficientMatrix.toArray().T)
    weights = {ngram: coefs.tolist() for ngram, coefs in ngram_coefs if coefs.any()}
    model = LicenceModel(
        templates, lr_model.interceptVector.toArray().tolist(), weights
    )
    return _calibrate_model(model, examples.filter("held_out"))


def find_notices(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.7,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Return one row per ``paragraph`` (zero-based) whose predicted ``family`` is not unknown.

    ``similarity`` is the highest fraction of a template's bigrams found in the paragraph, over the
    family's templates. A prediction is ``confirmed`` if this is at least ``min_similarity``. A
    paragraph that shares no bigram with any template is unknown. Null and empty texts have no
    notices, long texts are not truncated, and duplicate rows produce duplicate notices. Ties go to
    the family listed first.
    """
    keyed_docs = docs.select(frames.doc_id(), frames.digest(), "text")
    return _classify_paragraphs(
        _explode_paragraphs(keyed_docs, split("text", paragraph_break)),
        model,
        min_similarity,
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.7
) -> DataFrame:
    """Return each row's confirmed ``families``, with the best match as ``licence``.

    If none is confirmed, ``licence`` is unknown and its scores are null. ``unconfirmed`` lists the
    families predicted without a template match, for review. Results depend only on the text, and
    empty input produces empty output.

    Each line is classified as a paragraph. Lines that appear soft-wrapped, as in a source file
    header, are also classified together as one paragraph.
    """
    wrapped_paragraphs = F.filter(
        split("text", _HARD_BREAK), lambda segment: segment.contains("\n")
    )
    segments = concat(split("text", "\n"), wrapped_paragraphs)
    paragraphs = _explode_paragraphs(
        docs.select(frames.doc_id(), frames.digest(), "text"), segments
    )
    licences_by_digest = (
        _classify_paragraphs(paragraphs, model, min_similarity)
        .groupBy("digest")
        .agg(
            expr(
                "max(if(confirmed, struct(similarity, probability, family), NULL)) AS best"
            ),
            expr("sort_array(collect_set(if(confirmed, family, NULL))) AS families"),
            expr("sort_array(collect_set(family)) AS predicted"),
        )
    )
    doc_keys = docs.select(frames.doc_id(), frames.digest())
    return join_lookup(doc_keys, licences_by_digest, ["digest"]).selectExpr(
        "doc_id",
        f"coalesce(best.family, '{UNKNOWN}') AS licence",
        "best.probability",
        "best.similarity",
        "coalesce(families, array()) AS families",
        "coalesce(array_except(predicted, families), array()) AS unconfirmed",
    )


def _classify_paragraphs(
    paragraphs: DataFrame, model: LicenceModel, min_similarity: float
) -> DataFrame:
    bigrams_by_class = [
        [_extract_text_ngrams(text, 2) for text in model.templates.get(family, ())]
        for family in model.classes
    ]
    predicted_class = array_position("logits", array_max("logits")).cast("int") - 1
    similarities = transform(
        get(
            frames.nested_literal(bigrams_by_class, "array<array<array<string>>>"),
            "class",
        ),
        lambda bigrams: size(array_intersect("grams", bigrams)) / size(bigrams),
    )
    return (
        paragraphs.filter(_has_template_ngram(model.templates, 2))
        .withColumn("grams", evaluate_once(_build_ngram_features(col("words"))))
        .withColumn("logits", evaluate_once(model.logits(col("grams"))))
        .withColumn("class", predicted_class)
        .filter("class > 0")
        .select(
            "doc_id",
            "digest",
            "paragraph",
            get(lit(model.classes), "class").alias("family"),
            exp(_log_softmax(col("logits"), col("class"))).alias("probability"),
            array_max(similarities).alias("similarity"),
        )
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def _tokenize_text(text: str) -> list[str]:
    return re.sub(_SEPARATORS, " ", text.lower()).replace("licence", "license").split()


def _extract_text_ngrams(text: str, n: int) -> list[str]:
    words = _tokenize_text(text)
    return sorted({" ".join(words[i : i + n]) for i in range(len(words) - n + 1)})


def _explode_paragraphs(df: DataFrame, segments: Column) -> DataFrame:
    """Explode ``text`` into one ``paragraph`` per segment, with ``words`` as in ``_tokenize_text``."""
    normalized_text = F.replace(
        lower(frames.text_or_empty()), lit("licence"), lit("license")
    )
    return (
        df.withColumn("text", normalized_text)
        .select("*", posexplode(segments).alias("paragraph", "content"))
        .withColumn("words", evaluate_once(split("content", _SEPARATORS)))
        .drop("text", "content")
    )


def _build_ngram_features(words: Column) -> Column:
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    return array_union(words, bigrams)


def _has_template_ngram(templates: Mapping[str, Sequence[str]], n: int) -> Column:
    """Check whether ``words`` shares an n-gram with any template."""
    ngrams = {
        ngram
        for text in itertools.chain(*templates.values())
        for ngram in _extract_text_ngrams(text, n)
    }

    def to_sql_list(values: set[str]) -> str:
        return ", ".join(f"'{value}'" for value in sorted(values | {"-"}))

    return expr(f"""exists(sequence(1, size(words)), at ->
            element_at(words, at) IN ({to_sql_list({ngram.split()[0] for ngram in ngrams})})
            AND array_join(slice(words, at, {n}), ' ') IN ({to_sql_list(ngrams)}))""")


def _build_training_examples(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]],
    hard_negatives: Sequence[str],
    max_background: int,
) -> DataFrame:
    """Build examples with ``label``, ``grams`` and ``held_out`` columns."""
    uniform = frames.deterministic_uniform(col("doc_id"), col("text"))
    sampled_docs = docs.filter(uniform * docs.count() < max_background)
    lines = sampled_docs.select(
        explode(split(frames.text_or_empty(), "\n")).alias("text")
    )
    sampled_lines = (
        lines.distinct().orderBy(xxhash64("text"), "text").limit(max_background)
    )
    prose = _explode_paragraphs(sampled_lines, array("text")).filter(
        ~_has_template_ngram(templates, 3)
    )
    background = checkpoint_with_stats(
        prose.select("words", monotonically_increasing_id().alias("number"))
    )
    labelled_seeds = [
        {"label": label, "words": _tokenize_text(text)}
        for label, texts in enumerate([hard_negatives, *templates.values()])
        for text in texts
    ]
    seeds = frames.nested_literal(
        labelled_seeds, "array<struct<label int, words array<string>>>"
    )
    variants = (
        docs.sparkSession.range(0, _VARIANTS, numPartitions=1)
        .select(col("id").alias("variant"), inline(seeds))
        .withColumn("draw", xxhash64("variant", "words"))
        .withColumn("number", pmod("draw", lit(2 * background.rows + 1)))
        .join(background.frame.withColumnRenamed("words", "prose"), "number", "left")
    )
    words_after_dropout = F.filter(
        "words",
        lambda word, i: word.isin(LICENCE_KEYWORDS)
        | (frames.deterministic_uniform(col("draw"), i) > _WEAR),
    )
    # Taking every other word keeps a notice's vocabulary but not its phrases: a negative example.
    is_synthetic_negative = col("variant") % _SCATTERED_EVERY == 0
    alternate_words = F.filter("words", lambda _, i: pmod("draw", lit(2)) == i % 2)
    context = coalesce(F.slice("prose", 1, _CONTEXT_WORDS), array())
    augmented_examples = variants.select(
        when(is_synthetic_negative, 0).otherwise(col("label")).alias("label"),
        concat(
            context,
            when(is_synthetic_negative, alternate_words).otherwise(words_after_dropout),
        ).alias("words"),
        "variant",
    )
    background_examples = background.frame.selectExpr(
        "0 AS label", "words", "number AS variant"
    )
    held_out = (col("variant") % _HELD_OUT_EVERY == 0).alias("held_out")
    return augmented_examples.union(background_examples).select(
        "label", _build_ngram_features(col("words")).alias("grams"), held_out
    )


def _log_softmax(logits: Column, index: Column) -> Column:
    max_logit = array_max(logits)
    sum_exp = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return get(logits, index) - max_logit - log(sum_exp)


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Apply the temperature and unknown-class shift that minimize held-out log loss."""
    adjusted_logits = expr(
        "transform(logits, (logit, at) -> logit / temperature + shift * int(at = 0))"
    )
    temperature, shift, _ = (
        held_out.select(
            "label", evaluate_once(model.logits(col("grams"))).alias("logits")
        )
        .withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("shift", explode(lit(_UNKNOWN_SHIFTS)))
        .withColumn("adjusted", evaluate_once(adjusted_logits))
        .groupBy("temperature", "shift")
        .agg(F.sum(_log_softmax(col("adjusted"), col("label"))).alias("likelihood"))
        .orderBy(desc("likelihood"), "temperature", "shift")
        .first()
    )

    def apply_temperature(logits: Sequence[float]) -> list[float]:
        return np.round(np.divide(logits, temperature), 4).tolist()

    intercepts = apply_temperature(model.intercepts)
    intercepts[0] += shift
    weights = {
        ngram: apply_temperature(logits) for ngram, logits in model.weights.items()
    }
    return replace(model, intercepts=intercepts, weights=weights)
