"""Licence detection using a paragraph classifier, with predictions confirmed against licence templates.

The classifier is a multinomial logistic regression on binary unigram and bigram features. It has an unknown class
for paragraphs with no recognised licence, and its probabilities are calibrated on held-out examples. Inference uses
only Spark SQL functions: logits are computed by joining n-grams to a weights table and summing per paragraph.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    concat_ws,
    element_at,
    explode_outer,
    expr,
    from_json,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    split,
    when,
)

from latelane.functions.columns import named_columns
from latelane.llm.license_notices import NOTICES, OTHER_NOTICES, OTHER_PROSE, STOP_WORDS
from latelane.session import staged

UNKNOWN = "unknown"
# Split paragraphs at a blank line or after a line that ends a sentence. Treat other line breaks as wrapping.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)\s*"
_HELD_OUT_SHARE, _DROPPED_WORD_SHARE = 0.25, 0.08


def _to_sql_list(words: Iterable[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)


def _create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a single JSON literal, so reading it does not start a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(list(rows))), f"array<{schema}>"))
    )


def _with_words(paragraphs: DataFrame) -> DataFrame:
    """Tokenise `text` into lowercase `words`. Drop numbers, since years and versions do not affect the family."""
    return paragraphs.selectExpr(
        "*", r"regexp_extract_all(lower(text), r'\p{L}[\p{L}\p{N}]*', 0) AS words"
    )


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Add a `grams` column of distinct unigrams and bigrams."""
    bigrams = "transform(slice(words, 2, size(words)), (word, at) -> concat(words[at], ' ', word))"
    return paragraphs.selectExpr("*", f"array_union(words, {bigrams}) AS grams")


def _with_features(paragraphs: DataFrame) -> DataFrame:
    """Add `words` and `grams`, excluding n-grams made up only of stop words."""
    filtered_ngrams = f"filter(grams, gram -> exists(split(gram, ' '), word -> word NOT IN ({_to_sql_list(STOP_WORDS)})))"
    return _with_ngrams(_with_words(paragraphs)).withColumn(
        "grams", expr(filtered_ngrams)
    )


def _create_notices_df(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = (
        {"family": family, "text": text}
        for family, texts in notices.items()
        for text in texts
    )
    return _create_literal_df(spark, rows, "struct<family: string, text: string>")


def generate_notice_examples(spark: SparkSession, variants: int = 24) -> DataFrame:
    """Generate labelled paragraphs from the built-in notices, augmented with word dropout and unrelated text.

    Each individual word of a notice is also added as an unknown-class example, to cover cases like the German "mit".
    """
    distractors = lit(list(OTHER_PROSE))
    keep_word = f"variant % 2 = 1 OR pmod(xxhash64(text, variant, at), 100) >= {100 * _DROPPED_WORD_SHARE}"
    dropout_text = expr(
        f"array_join(filter(split(text, ' '), (word, at) -> {keep_word}), ' ')"
    )
    distractor = when(
        expr("variant % 3 = 0"),
        distractors[pmod(F.hash("text", "variant"), len(OTHER_PROSE))],
    )
    notices = _create_notices_df(
        spark, {**NOTICES, UNKNOWN: OTHER_PROSE + OTHER_NOTICES}
    )
    notice_variants = notices.selectExpr(
        "*", f"explode(sequence(1, {variants})) AS variant"
    )
    words = _with_words(notices).selectExpr("explode(words) AS word").distinct()
    word_negatives = words.selectExpr(
        f"'{UNKNOWN}' AS family", "word", "explode(sequence(1, 4)) AS variant"
    )
    return notice_variants.select(
        "family", concat_ws(" ", distractor, dropout_text, "variant").alias("text")
    ).union(word_negatives.select("family", concat_ws(" ", "word", "variant")))


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier with n-gram `weights` and `templates` per family. The unknown class is at index 0."""

    families: Sequence[str]
    intercepts: Sequence[float]
    words: Sequence[str]
    weights: DataFrame
    templates: DataFrame
    temperature: float = 1.0
    unknown_offset: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        max_examples: int = 50_000,
        max_features: int = 20_000,
    ) -> LicenseModel:
        """Fit on up to `max_examples` sampled paragraphs (`text`, `family`), holding out a quarter for calibration.

        A null family is treated as UNKNOWN. The vocabulary has at most `max_features` n-grams plus those in
        `notices`, which bounds the broadcast size.
        """
        spark = examples.sparkSession
        labelled = examples.filter("text IS NOT NULL").selectExpr(
            "text", f"coalesce(family, '{UNKNOWN}') AS family"
        )
        sample = staged(
            _with_features(
                labelled.orderBy(F.hash("text", "family")).limit(max_examples)
            )
        )
        is_held_out = expr(f"pmod(xxhash64(text), 100) < {100 * _HELD_OUT_SHARE}")
        training = sample.filter(~is_held_out)
        [(training_families,)] = training.selectExpr("collect_set(family)").collect()
        families = [UNKNOWN, *sorted(set(training_families) - {UNKNOWN})]
        if UNKNOWN not in training_families or len(families) < 2:
            raise ValueError(
                "The examples must include a licence family and paragraphs without one."
            )

        vectorizer = CountVectorizer(
            inputCol="grams", outputCol="features", vocabSize=max_features
        ).fit(training)
        label = array_position(lit(families), col("family")) - 1
        lr = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        lr_model = lr.fit(
            vectorizer.transform(training).select("features", label.alias("label"))
        )

        templates = _with_features(_create_notices_df(spark, notices)).select(
            "family", "text", "grams"
        )
        weights = {
            ngram: [0.0] * len(families)
            for row in templates.collect()
            for ngram in row.grams
        }
        weights |= zip(
            vectorizer.vocabulary,
            lr_model.coefficientMatrix.toArray().T.round(4).tolist(),
        )
        rows = ({"gram": ngram, "weights": values} for ngram, values in weights.items())
        model = cls(
            families,
            lr_model.interceptVector.toArray().tolist(),
            sorted(
                {word for ngram in weights for word in ngram.split()} - set(STOP_WORDS)
            ),
            staged(
                _create_literal_df(
                    spark, rows, "struct<gram: string, weights: array<double>>"
                )
            ),
            templates.groupBy("family").agg(
                *named_columns(templates="collect_list(struct(text, grams))")
            ),
        )
        return model._calibrated(sample.filter(is_held_out).select("family", "text"))

    def _logits(self, paragraphs: DataFrame) -> DataFrame:
        """Replace `text` with `logits` and in-vocabulary `grams`. Paragraphs with none are dropped as unknown."""
        key_cols = [column for column in paragraphs.columns if column != "text"]
        # Every vocabulary n-gram contains one of these words, so this prefilter only avoids needless bigram work.
        candidates = _with_words(paragraphs).filter(
            f"exists(words, word -> word IN ({_to_sql_list(self.words)}))"
        )
        ngrams = _with_ngrams(candidates).selectExpr(
            *key_cols, "xxhash64(text) AS wording", "grams"
        )
        exploded_ngrams = ngrams.select(
            *key_cols, "wording", explode_outer("grams").alias("gram")
        )
        duplicate_count = "(count(*) / size(collect_set(gram)))"
        logit_exprs = ", ".join(
            f"{intercept}D + sum(weights[{idx}]) / {duplicate_count}"
            for idx, intercept in enumerate(self.intercepts)
        )
        return (
            exploded_ngrams.join(broadcast(self.weights), "gram")
            .groupBy(*key_cols, "wording")
            .agg(
                *named_columns(
                    logits=f"array({logit_exprs})", grams="collect_set(gram)"
                )
            )
        )

    @staticmethod
    def _with_probabilities(scored: DataFrame) -> DataFrame:
        """Add `probabilities`, the softmax of `logits` adjusted by the `temperature` and `unknown_offset` columns."""
        softmax_steps = {
            "adjusted": "transform(logits, (logit, at) -> logit / temperature + if(at = 0, unknown_offset, 0))",
            "highest": "array_max(adjusted)",
            "odds": "transform(adjusted, logit -> exp(logit - highest))",
            "all_odds": "aggregate(odds, 0D, (sum, one) -> sum + one)",
            "probabilities": "transform(odds, one -> one / all_odds)",
        }
        for name, expression in softmax_steps.items():
            # `explode` stops Catalyst from inlining each step into the next lambda and re-evaluating it per family.
            scored = scored.selectExpr("*", f"explode(array({expression})) AS {name}")
        return scored

    def _calibrated(self, held_out: DataFrame) -> LicenseModel:
        """Grid-search the temperature and unknown-class offset to minimise held-out log loss."""
        grid_logits = (
            self._logits(held_out)
            .selectExpr(
                "*",
                "explode(transform(sequence(-4, 6), step -> pow(1.25, step))) AS temperature",
            )
            .selectExpr(
                "*",
                "explode(transform(sequence(-6, 6), step -> step / 2)) AS unknown_offset",
            )
        )
        true_class_prob = element_at(
            "probabilities",
            array_position(lit(self.families), col("family")).cast("int"),
        )
        losses = self._with_probabilities(
            grid_logits.filter(col("family").isin(self.families))
        )
        losses = losses.groupBy("temperature", "unknown_offset").agg(
            avg(-log(true_class_prob + 1e-12)).alias("loss")
        )
        best = losses.orderBy("loss", "temperature", "unknown_offset").first()
        return (
            replace(
                self, temperature=best.temperature, unknown_offset=best.unknown_offset
            )
            if best
            else self
        )

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_similarity: float = 0.7
    ) -> DataFrame:
        """Return one row per paragraph of `text` classified into a licence family with at least `min_probability`.

        Columns are `doc_id`, `paragraph` (zero-based), `family`, `probability`, the family's nearest `template`,
        `similarity` (the fraction of that template's n-grams found in the paragraph) and `confirmed` (whether it
        meets `min_similarity`).

        Null and empty texts produce no findings. Duplicate rows are reported once, and rows without an id are
        reported under a null id. Ties between families are broken by name. Other columns are ignored.
        """
        paragraphs = docs.select(
            "doc_id",
            posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "text"),
        )
        scored = self._logits(paragraphs).withColumns(
            {
                "temperature": lit(self.temperature),
                "unknown_offset": lit(self.unknown_offset),
            }
        )
        argmax_position = expr(
            "int(array_position(probabilities, array_max(probabilities)))"
        )
        predictions = (
            self._with_probabilities(scored)
            .withColumn("family", element_at(lit(self.families), argmax_position))
            .withColumn("probability", array_max("probabilities"))
            .filter(f"family <> '{UNKNOWN}' AND probability >= {min_probability}")
        )
        template_score = "struct(size(array_intersect(one.grams, grams)) / size(one.grams) AS similarity, one.text AS text)"
        return (
            predictions.join(broadcast(self.templates), "family", "left")
            .withColumn(
                "nearest",
                expr(f"array_max(transform(templates, one -> {template_score}))"),
            )
            .select(
                "doc_id",
                "paragraph",
                "family",
                "probability",
                *named_columns(
                    template="nearest.text",
                    similarity="nearest.similarity",
                    confirmed=f"coalesce(nearest.similarity >= {min_similarity}, false)",
                ),
            )
        )


def aggregate_by_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return one row per `doc_id` with its confirmed `families` and the unconfirmed `suspected` ones to review."""
    combined = docs.select("doc_id").unionByName(findings, allowMissingColumns=True)
    confirmed_families = "collect_set(family) FILTER (WHERE confirmed)"
    return combined.groupBy("doc_id").agg(
        *named_columns(
            families=f"sort_array({confirmed_families})",
            suspected=f"sort_array(array_except(collect_set(family), {confirmed_families}))",
            probability="max(probability) FILTER (WHERE confirmed)",
            paragraphs="sort_array(collect_set(paragraph) FILTER (WHERE confirmed))",
        )
    )
