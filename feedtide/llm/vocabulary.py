"""Load tokenizer definitions in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer

from feedtide.llm.kernels.tokenizing import validate_tokenizer_definition


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. Its definition is serialized with the tasks, so executors do not need the file."""

    definition: str = field(repr=False)

    def __post_init__(self) -> None:
        validate_tokenizer_definition(self.definition)

    @classmethod
    def load(cls, file: str, base_dir: str | None = None) -> Vocabulary:
        """Load a tokenizer file. Relative paths resolve against ``base_dir``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), file).read_text(
                encoding="utf-8"
            )
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @property
    def greatest_id(self) -> int:
        return max(self.tokenizer.get_vocab().values())
