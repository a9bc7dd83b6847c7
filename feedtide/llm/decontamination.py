"""Detect benchmark contamination by searching an inverted index of the documents for benchmark n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.evaluation import let
from feedtide.llm.corpus import LookupTable, sanitize_utf8, exclude_documents
from feedtide.llm.inverted_index import InvertedIndex, term_of, extract_words
from feedtide.llm.spans import coalesce_array
from feedtide.storage.scratch import MaterializedFrame, create_scratch_folder


def _windows(text: Column, ngram_size: int) -> Column:
    """Return the n-grams of ``ngram_size`` terms in ``text``. A shorter text with any terms yields one n-gram."""

    def build_ngrams(terms: Column) -> Column:
        length = F.least(F.size(terms), F.lit(ngram_size))

        def get_ngram(start: Column) -> Column:
            return F.transform(
                F.sequence(start, start + length - 1), lambda i: terms[i]
            )

        return F.when(
            length > 0,
            F.transform(F.sequence(F.lit(0), F.size(terms) - length), get_ngram),
        )

    return let(F.transform(extract_words(text), term_of), build_ngrams)


def _search_benchmark_windows(
    index: InvertedIndex, benchmark: DataFrame, window_words: int, slack: int
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark's n-grams as ``(phrase_id, item_id)`` rows, and their matches in the index."""
    if window_words < 1 or slack < 0:
        raise ValueError(
            "a window needs at least one word, and the slack must not be negative"
        )
    ngrams = benchmark.select(
        "item_id", F.explode(_windows(sanitize_utf8(), window_words)).alias("terms")
    )
    phrases = MaterializedFrame(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    ).rows
    return ngrams.join(phrases, "terms").select(
        "phrase_id", "item_id"
    ).distinct(), index.search(phrases, slack)


def find_contamination_in_index(
    index: InvertedIndex, benchmark: DataFrame, window_words: int = 10, slack: int = 2
) -> DataFrame:
    """Like ``find_contamination``, but uses an index reusable across benchmarks and also returns ``row_key``."""
    ngrams, occurrences = _search_benchmark_windows(
        index, benchmark, window_words, slack
    )
    item_lookup = LookupTable(ngrams)
    matches = MaterializedFrame(occurrences).rows

    is_exact = F.col("drift") == 0
    matched_position = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    )
    hits = (
        matches.filter(is_exact)
        .select("serial", matched_position.alias("position"))
        .distinct()
    )
    near_match_counts = (
        matches.filter(~is_exact).groupBy("serial").agg(F.count("*").alias("n_near"))
    )
    matched_items = item_lookup.join(
        matches.filter(is_exact).select("serial", "phrase_id").distinct(), ["phrase_id"]
    )
    match_stats = LookupTable(
        hits.groupBy("serial")
        .agg(F.count("*").alias("n_hit"))
        .join(
            matched_items.groupBy("serial").agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids")
            ),
            "serial",
        )
        .join(near_match_counts, "serial", "full")
    )
    return index.documents.join(match_stats.side, "serial", "left").select(
        "row_key",
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        coalesce_array(F.col("item_ids")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.zeroifnull("n_near").alias("n_near"),
    )


def _query_temporary_index(
    documents: DataFrame, query_fn: Callable[[InvertedIndex], DataFrame]
) -> DataFrame:
    """Run ``query_fn`` against a temporary index of the documents and return the materialized result."""
    scratch_dir = create_scratch_folder(documents.sparkSession, "index")
    index = InvertedIndex.build(documents, str(scratch_dir / "postings"))
    result = MaterializedFrame(query_fn(index))
    scratch_dir.remove()
    return result.rows


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slack: int = 2
) -> DataFrame:
    """Report the n-gram overlap of each ``(doc_id, text)`` row with the benchmark's ``(item_id, text)`` rows.

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. The output has
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact n-gram match), the ``item_ids`` of those n-grams,
    ``contaminated``, and ``n_near``: near matches with words shifted by up to ``slack`` positions, e.g. by light edits.

    Null text has no words, and long text is indexed in full. Items with a null id count as contamination but are
    not listed, and duplicate items count once. Documents with null or duplicate ids each produce a row. Other
    columns are ignored, an empty corpus produces empty output, and an empty benchmark flags no documents.
    """
    report = _query_temporary_index(
        documents,
        lambda index: find_contamination_in_index(
            index, benchmark, window_words, slack
        ),
    )
    return report.drop("row_key")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slack: int = 2
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, preserving all columns.

    An n-gram of ``window_words`` words also matches if they are shifted by up to ``slack`` positions, e.g. by light
    edits. Shorter items must match exactly, since a few words often appear close together by chance.
    """

    def find_contaminated_documents(index: InvertedIndex) -> DataFrame:
        _, occurrences = _search_benchmark_windows(
            index, benchmark, window_words, slack
        )
        matches = occurrences.filter(
            (F.col("drift") == 0) | (F.col("length") == window_words)
        )
        return LookupTable(matches.select("serial").distinct()).pick(
            index.documents, ["serial"], "left_semi"
        )

    return exclude_documents(
        documents, _query_temporary_index(documents, find_contaminated_documents)
    )
