"""Learn themes from post text so that posts without hashtags also appear in trends.

Posts are short and cover one topic, so each is assigned a single theme: its spherical k-means cluster
on term weights (Dhillon and Modha, 2001). Model size is themes times vocabulary size, regardless of data volume.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    ElementwiseProduct,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import normalize_search_text
from feedtide.operators.windows import SLIDING, Windows, window_counts
from feedtide.storage.scratch import materialize

# URLs, mentions, the retweet marker and HTML entities carry no topic information, so they are not captured.
_MARKUP_OR_TERM = r"https?://\S+|@\w+|^rt |&\w+;|([\p{L}\p{M}]{2,})"
# Placeholder term added to every post with near-zero weight, since cosine distance is undefined for zero vectors.
_BLANK = ""


def with_terms(posts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``terms``, an array of its distinct words."""
    words = F.regexp_extract_all(
        normalize_search_text(F.coalesce("text", F.lit(""))), F.lit(_MARKUP_OR_TERM), 1
    )
    return posts.withColumn("terms", F.array_union(words, F.array(F.lit(_BLANK)))).drop(
        "text"
    )


def fit_theme_model(
    posts: DataFrame,
    themes: int = 16,
    vocabulary_size: int = 20_000,
    min_posts: int = 3,
    max_share: float = 0.1,
    iterations: int = 10,
    seed: int = 0,
) -> PipelineModel | None:
    """Fit a model that clusters posts by ``terms``, or return None if no term is eligible.

    A term is eligible if it occurs in at least ``min_posts`` posts and at most ``max_share`` of all posts; more
    frequent terms are stop words or the tracked keyword itself. The top ``vocabulary_size`` terms each get a
    dimension, and the rest are hashed into the same number of buckets to keep the model size bounded.
    """
    post_count = posts.count()
    term_counts = materialize(
        posts.select(F.explode("terms").alias("term"))
        .filter(F.col("term") != _BLANK)
        .groupBy("term")
        .count()
        .filter(F.col("count") >= min_posts)
    )
    is_eligible = F.col("count") <= max_share * post_count
    top_terms = (
        term_counts.filter(is_eligible)
        .orderBy(F.desc("count"), "term")
        .limit(vocabulary_size)
    )
    doc_freqs = dict(zip(*top_terms.toArrow().to_pydict().values()))
    if not doc_freqs:
        return None
    buckets = (
        term_counts.filter(is_eligible)
        .join(top_terms, "term", "left_anti")
        .groupBy(F.pmod(F.xxhash64("term"), vocabulary_size))
        .agg(F.max(F.struct("count", "term"))["term"], F.sum("count"))
        .collect()
    )
    # The collect is bounded: at most (average terms per post) / max_share terms can exceed the frequency limit.
    unhashed_terms = (
        [*doc_freqs, *(row.term for row in term_counts.filter(~is_eligible).collect())]
        if buckets
        else []
    )
    hashing_stages = _hashing_stages(
        unhashed_terms, {bucket: term for bucket, term, _ in buckets}, vocabulary_size
    )
    doc_freqs |= {term: min(count, post_count) for _, term, count in buckets}

    vocabulary_table = pa.table(
        {"all_terms": [[term, _BLANK] for term in sorted(doc_freqs)]}
    )
    vectorizer = CountVectorizer(
        inputCol="all_terms", outputCol="known_terms", vocabSize=len(doc_freqs) + 1
    ).fit(posts.sparkSession.createDataFrame(vocabulary_table))
    doc_freqs[_BLANK] = post_count
    idf = np.log(
        (post_count + 1) / np.array([doc_freqs[term] for term in vectorizer.vocabulary])
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=idf, inputCol="known_terms", outputCol="features"
    )
    feature_stages = [*hashing_stages, vectorizer, idf_scaler]
    # Short texts are nearly equidistant, so extra passes to choose well-separated initial centroids do not help.
    kmeans = KMeans(
        k=themes,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=iterations,
        seed=seed,
    )
    examples = (
        PipelineModel(feature_stages)
        .transform(posts)
        .filter(_has_known_term())
        .select("features")
    )
    return PipelineModel([*feature_stages, kmeans.fit(examples)])


def _hashing_stages(
    unhashed_terms: list[str], term_by_bucket: dict[int, str], num_buckets: int
) -> list[Transformer]:
    """Build stages that add ``all_terms``: a post's terms plus the bucket representative of each hashed term."""
    # Terms contain only letters, so they need no SQL escaping.
    bucket_terms = " ".join(
        term_by_bucket.get(bucket, _BLANK) for bucket in range(num_buckets)
    ).rstrip()
    bucket_term_sql = f"coalesce(get(split('{bucket_terms}', ' '), int(pmod(xxhash64(term), {num_buckets}))), '{_BLANK}')"
    all_terms_sql = (
        f"array_union(terms, transform(hashed_terms, term -> {bucket_term_sql}))"
    )
    excluded_terms = [_BLANK, *unhashed_terms]
    return [
        StopWordsRemover(
            inputCol="terms",
            outputCol="hashed_terms",
            stopWords=excluded_terms,
            caseSensitive=True,
        ),
        SQLTransformer(
            statement=f"SELECT *, {all_terms_sql} AS all_terms FROM __THIS__"
        ),
    ]


def with_theme(posts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add each post's ``theme_no``, or null if none of its ``terms`` is in the vocabulary. Supports streaming."""
    if model is None:
        return posts.withColumn("theme_no", F.lit(None).cast("int"))
    theme_no = F.when(_has_known_term(), F.col("prediction"))
    return model.transform(posts).select(*posts.columns, theme_no.alias("theme_no"))


def theme_names(model: PipelineModel | None, terms_per_name: int = 5) -> list[str]:
    """Return a name for each theme built from its highest-weighted terms, ordered by theme number."""
    if model is None:
        return []
    *_, vectorizer, _, kmeans_model = model.stages
    vocabulary = vectorizer.vocabulary

    def build_name(weights: np.ndarray) -> str:
        top_indices = np.argsort(-weights, kind="stable")[:terms_per_name]
        return " ".join(
            vocabulary[index] for index in top_indices if weights[index] > 0
        ).strip()

    return [build_name(center) for center in kmeans_model.clusterCenters()]


def theme_counts(
    posts: DataFrame, model: PipelineModel | None, windows: Windows = SLIDING
) -> DataFrame:
    """Count total posts and posts without hashtags per window and theme."""
    is_untagged = F.coalesce(F.size("hashtags") <= 0, F.lit(True))
    themed_posts = with_theme(
        posts.select("event_time", "terms", is_untagged.alias("untagged")), model
    )
    names = F.lit(theme_names(model)).cast("array<string>")
    return (
        window_counts(themed_posts, windows, ["theme_no", "untagged"])
        .groupBy("window_start", "window_end", "theme_no")
        .agg(
            F.get(names, F.col("theme_no")).alias("theme"),
            F.sum("num").alias("num"),
            F.sum(F.when(F.col("untagged"), F.col("num")).otherwise(0)).alias(
                "without_hashtags"
            ),
        )
    )


def _has_known_term() -> Column:
    return F.size(F.unwrap_udt("known_terms")["indices"]) > 1
