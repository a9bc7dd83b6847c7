"""Exact token counting that skips BPE merges for known single-token words.

Most words encode to a single token. Vocabulary membership does not guarantee this, because applying the
merges in order may produce a different split. Each vocabulary entry is therefore encoded once before the job
runs. Pre-tokens in the verified set count as one token, and only the rest go through BPE merging.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.llm.corpus import sanitize_utf8
from feedtide.llm.kernels import tokenizing
from feedtide.llm.vocabulary import Vocabulary


def get_single_token_strings(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the pre-tokens that encode to exactly one token, including special token strings."""
    tokenizer = vocabulary.tokenizer
    tokenize = tokenizer.model.tokenize
    word_suffix = tokenizer.model.end_of_word_suffix or ""
    candidates = (
        entry.removesuffix(word_suffix)
        for entry in tokenizer.get_vocab(False)
        if entry.endswith(word_suffix)
    )
    special_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return frozenset(
        pre_token for pre_token in candidates if len(tokenize(pre_token)) == 1
    ).union(special_tokens)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole`` for each ``(doc_id, text)`` row, without a shuffle.

    ``n_whole`` is the number of tokens counted without BPE merging. No special tokens are added, but a special
    token's string in the text counts as that token. Null text is treated as empty, and long text is not truncated.
    Rows with null or duplicate ids are counted independently. Other columns are ignored, and empty input returns
    an empty result.
    """
    count_partition = partial(
        tokenizing.count_tokens,
        vocabulary.definition,
        get_single_token_strings(vocabulary),
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    )
    return texts.mapInArrow(
        count_partition, "doc_id long, n_bytes long, n_tokens long, n_whole long"
    )
