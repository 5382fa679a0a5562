"""Topic modelling of low-score review comments with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from latelane.functions.columns import named_columns
from latelane.functions.measures import ELIGIBLE, percent, ratio
from latelane.functions.parsing import parse_score
from latelane.operators.deliveries import POOR_SCORE
from latelane.operators.skew import auto_salted_join
from latelane.session import materialize, staged

# Number of hash buckets. Feature hashing bounds the model size without dropping any terms.
NUM_FEATURES = 1 << 16
NO_TERMS_LABEL = "(no telling words)"
NUM_TOP_TERMS = 8
MAX_ITERATIONS = 15
# A topic's example is the shortest comment whose topic probability meets this threshold.
CONFIDENT_FIT_THRESHOLD = 0.9


def _count_complaints_by_terms(
    orders: DataFrame, reviews: DataFrame, language: str
) -> DataFrame:
    """Count low-score reviews of eligible orders, grouped by their term set after stop word removal.

    Topics are fitted to the distinct term sets, so long or heavily duplicated comments do not bias the model.
    """
    poor_reviews = reviews.filter(
        f"{parse_score('review_score')} <= {POOR_SCORE} AND review_comment_message IS NOT NULL"
    )
    tokens = poor_reviews.selectExpr(
        "order_id",
        "review_comment_message AS comment",
        "review_creation_date AS written",
        r"array_distinct(regexp_extract_all(lower(review_comment_message), r'[\p{L}\p{M}]{2,}+', 0)) AS tokens",
    )
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="words", stopWords=stop_words, caseSensitive=True
    )
    eligible_reviews = auto_salted_join(
        remover.transform(tokens),
        orders.filter(ELIGIBLE),
        "order_id",
        spread_by=["comment", "written"],
    )
    agg_exprs = named_columns(
        comment="min_by(comment, struct(length(comment), comment))",
        late_reviews="count_if(is_late = 1)",
        on_time_reviews="count_if(is_late = 0)",
    )
    return eligible_reviews.groupBy(*named_columns(words="sort_array(words)")).agg(
        *agg_exprs
    )


def _with_dominant_topic(comments: DataFrame, topics: int, seed: int) -> DataFrame:
    """Fit LDA and add each comment's most probable topic as `found`, or null if the comment has no terms."""
    hashed = comments.selectExpr(
        "*",
        f"transform(words, word -> string(pmod(hash(word), {NUM_FEATURES}))) AS hashes",
    )
    vocabulary = sorted(
        row.feature
        for row in hashed.selectExpr("explode(hashes) AS feature").distinct().collect()
    )
    if not vocabulary:
        return comments.selectExpr("*", "0D AS fit", "int(NULL) AS found")
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "hashes", "features"
    ).transform(hashed)
    model = LDA(
        k=topics,
        maxIter=MAX_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[0.1],
        seed=seed,
    ).fit(vectors.filter("size(words) > 0"))
    distributions = model.transform(vectors).withColumn(
        "mix", vector_to_array("topicDistribution")
    )
    dominant_topic_exprs = (
        "array_max(mix) AS fit",
        "if(fit > 0, int(array_position(mix, fit)), NULL) AS found",
    )
    return distributions.selectExpr(*comments.columns, *dominant_topic_exprs)


def _top_terms(assignments: DataFrame) -> DataFrame:
    """Return each topic's top terms, ranked by the number of reviews containing them."""
    term_counts = assignments.selectExpr(
        "found", "explode(words) AS word", "late_reviews + on_time_reviews AS reviews"
    )
    rank_sql = "row_number() OVER (PARTITION BY found ORDER BY sum(reviews) DESC, word)"
    ranked = (
        term_counts.groupBy("found", "word")
        .agg(*named_columns(place=rank_sql))
        .filter(f"place <= {NUM_TOP_TERMS}")
    )
    terms_sql = "array_join(sort_array(collect_list(struct(place, word))).word, ' ')"
    return ranked.groupBy("found").agg(*named_columns(top_terms=terms_sql))


def complaint_topics(
    orders: DataFrame,
    reviews: DataFrame,
    topics: int = 5,
    language: str = "english",
    seed: int = 2,
) -> DataFrame:
    """Return the topics of comments scored 1 or 2, largest first, with their shares among late and on-time orders.

    Lateness is not a model input. A `late_lift` above 1 marks a topic that is more common among late
    orders; it is null if no on-time order has the topic. Comments with no terms after stop word removal
    are counted in a separate row with a null `topic`.
    """
    comments = materialize(_count_complaints_by_terms(orders, reviews, language))
    agg_exprs = named_columns(
        example=f"min_by(comment, struct(fit < {CONFIDENT_FIT_THRESHOLD}, length(comment), comment))",
        reviews="sum(late_reviews + on_time_reviews)",
        late_reviews="sum(late_reviews)",
        on_time_reviews="sum(on_time_reviews)",
    )
    assignments = staged(_with_dominant_topic(comments, topics, seed))
    topic_stats = (
        assignments.groupBy("found")
        .agg(*agg_exprs)
        .join(_top_terms(assignments), "found", "left")
    )
    return topic_stats.selectExpr(
        "nvl2(found, row_number() OVER (ORDER BY found IS NULL, reviews DESC, found), NULL) AS topic",
        f"coalesce(top_terms, '{NO_TERMS_LABEL}') AS top_terms",
        "* EXCEPT (found, top_terms)",
        f"{percent('late_reviews', 'sum(late_reviews) OVER ()')} AS late_share_pct",
        f"{percent('on_time_reviews', 'sum(on_time_reviews) OVER ()')} AS on_time_share_pct",
    ).selectExpr("*", f"{ratio('late_share_pct', 'on_time_share_pct')} AS late_lift")
