"""Command-line interface for the corpus operators: ``python -m feedtide.llm COMMAND INPUT OUTPUT``.

Each command reads a Parquet table or WARC files and writes to a new directory.
"""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm import (
    chat,
    decontamination,
    language,
    near_duplicates,
    packing,
    pii,
    quality,
    warc,
)
from feedtide.llm.token_counts import count_tokens
from feedtide.llm.token_files import write_token_files
from feedtide.llm.vocabulary import Vocabulary
from feedtide.session import open_session
from feedtide.storage.scratch import materialize


def _sanitise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace personal data, and the terms that reveal it."""
    custom_detectors = (
        [pii.Detector.of_phrases("protected", args.protect)] if args.protect else []
    )
    policy = pii.RedactionPolicy(
        [*pii.PII_DETECTORS, *custom_detectors], args.max_disclosure
    )
    return pii.sanitise_documents(spark.read.parquet(args.input), policy)


def _count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count each document's tokens."""
    return count_tokens(spark.read.parquet(args.input), args.tokenizer)


def _filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that break no quality rule."""
    return quality.filter_by_quality(spark.read.parquet(args.input))


def _format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut conversations into formatted windows with loss masks."""
    budget = chat.TokenBudget(args.tokens, args.history_tokens, args.history_turns)
    exact_tokens = F.col(args.token_column) if args.token_column else None
    return chat.format_conversations(
        spark.read.parquet(args.input), budget, exact_tokens
    )


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack documents into sequences of token ids."""
    documents = spark.read.parquet(args.input)
    chunks = materialize(
        packing.chunk_documents(documents, args.tokenizer, args.tokens, args.end_id)
    )
    return packing.fill_sequences(
        packing.pack_best_fit(chunks.drop("ids"), args.tokens), chunks
    )


def _deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    similarity_config = near_duplicates.SimilarityConfig(args.shingle_words)
    return near_duplicates.drop_near_duplicates(
        spark.read.parquet(args.input), similarity_config
    )


def _filter_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that are clearly in a wanted language."""
    model = language.train_text_model(spark.read.parquet(args.labelled or args.input))
    return language.filter_by_language(
        spark.read.parquet(args.input), model, args.languages
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that quote no benchmark item."""
    documents, benchmark = map(spark.read.parquet, (args.input, args.benchmark))
    return decontamination.drop_contaminated(
        documents, benchmark, args.window_words, args.slack
    )


def _write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write documents as bit-packed token files."""
    write_token_files(
        spark.read.parquet(args.input), args.tokenizer, args.output, args.end_id
    )


def _resolve_revisits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give the not-modified revisits in WARC files their payloads and headers."""
    return warc.resolve_revisits(warc.parse_records(warc.read_warc(spark, args.input)))


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed namespace exposes the selected command's handler as ``run``."""
    parser = ArgumentParser(
        prog="feedtide.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="new folder to write")
        subparser.set_defaults(run=handler)
        return subparser

    sanitise = add_command("sanitise", _sanitise)
    sanitise.add_argument(
        "--protect", nargs="+", help="words or phrases to protect as well"
    )
    sanitise.add_argument(
        "--max-disclosure",
        type=float,
        default=pii.RedactionPolicy.max_disclosure,
        help="from 0 to 1",
    )
    add_command("filter-quality", _filter_quality)
    chats = add_command("format-chats", _format_chats)
    chats.add_argument(
        "--tokens", type=int, default=chat.TokenBudget.tokens, help="budget of a window"
    )
    chats.add_argument(
        "--history-tokens",
        type=int,
        default=chat.TokenBudget.history_tokens,
        help="part kept for history",
    )
    chats.add_argument(
        "--history-turns",
        type=int,
        default=chat.TokenBudget.history_turns,
        help="most turns to repeat",
    )
    chats.add_argument(
        "--token-column",
        help="column with each text's exact tokens; else they are estimated",
    )
    deduplicate = add_command("deduplicate", _deduplicate)
    deduplicate.add_argument(
        "--shingle-words", type=int, default=5, help="words in a shingle"
    )
    languages = add_command("filter-languages", _filter_languages)
    languages.add_argument(
        "--labelled", help="table of text and lang to learn from; else the input"
    )
    languages.add_argument(
        "--languages", nargs="+", help="languages to keep; else all that were learned"
    )
    decontaminate = add_command("decontaminate", _decontaminate)
    decontaminate.add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )
    decontaminate.add_argument(
        "--window-words", type=int, default=10, help="words that make a quotation"
    )
    decontaminate.add_argument(
        "--slack",
        type=int,
        default=2,
        help="places that its words may be off; 0 for exact",
    )
    add_command("resolve-revisits", _resolve_revisits)

    count, pack, write = map(
        add_command,
        ("count-tokens", "pack", "write-tokens"),
        (_count_tokens, _pack, _write_tokens),
    )
    for command_parser in (count, pack, write):
        command_parser.add_argument(
            "--tokenizer",
            required=True,
            type=Vocabulary.load,
            help="tokenizer's JSON file",
        )
    for command_parser in (pack, write):
        command_parser.add_argument(
            "--end-id", required=True, type=int, help="id that ends each document"
        )
    pack.add_argument("--tokens", type=int, default=1024, help="capacity of a sequence")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.run(open_session(master=args.master), args)
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
