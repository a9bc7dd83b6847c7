"""Shared tokenizer, sample corpus and Spark session fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedtide.llm.corpus import MAX_LOOKUP_BYTES_SETTING
from feedtide.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from feedtide.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def vocabulary(request: pytest.FixtureRequest) -> Vocabulary:
    return Vocabulary.load(request.param)


@pytest.fixture(scope="session")
def cramped_spark(cramped_spark: SparkSession) -> SparkSession:
    """Extend the no-broadcast session to force a shuffle join for every lookup."""
    cramped_spark.conf.set(MAX_LOOKUP_BYTES_SETTING, "-1")
    return cramped_spark


@pytest.fixture(scope="session")
def corpus_dir(samples: Path) -> str:
    return str(samples / "sf0.01")
