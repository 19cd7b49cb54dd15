"""The command line: ``python -m orderfeed.llm --help``.

Each command reads one Parquet table and writes a new one, so they can be chained in any order.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from orderfeed.cli import create_base_parser
from orderfeed.llm.chat_windows import Budget, build_chat_windows
from orderfeed.llm.chosen_path import PathSearch
from orderfeed.llm.exact_dedup import drop_exact_duplicates
from orderfeed.llm.fingerprints import fingerprint
from orderfeed.llm.jaccard_join import drop_near_duplicates
from orderfeed.llm.language_id import train_language_identifier
from orderfeed.llm.line_dedup import drop_duplicate_lines
from orderfeed.llm.mixing import Recipe, mix
from orderfeed.llm.packing import Capacity, assemble_sequences, pack
from orderfeed.llm.sharding import assign_shards, write_shards
from orderfeed.llm.tokens import tokenize_documents
from orderfeed.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls


def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Keep the pages whose url is allowed, by a rule or else by the words in it."""
    given = [(ALLOW, text) for text in args.allow] + [
        (BLOCK, text) for text in args.block
    ]
    pages = classify_urls(
        spark.read.parquet(args.table), [Rule.parse(*rule) for rule in given]
    )
    pages.filter(col("verdict") == ALLOW).write.parquet(args.to)


def keep_languages(spark: SparkSession, args: Namespace) -> None:
    """Keep the documents in a language that the labelled ones teach, and name it."""
    identifier = train_language_identifier(
        spark.read.parquet(args.labelled or args.table)
    )
    docs = identifier.identify(spark.read.parquet(args.table))
    wanted = col("lang_pred").isin(args.only) if args.only else lit(True)
    docs.filter(wanted & ~col("rejected")).drop("rejected").write.parquet(args.to)


def remove_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the documents that are equal but for white space."""
    drop_exact_duplicates(spark.read.parquet(args.table)).write.parquet(args.to)


def remove_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the documents that share most of their word shingles."""
    search = PathSearch(args.threshold, args.recall)
    drop_near_duplicates(
        spark.read.parquet(args.table), args.words, search
    ).write.parquet(args.to)


def remove_passages(spark: SparkSession, args: Namespace) -> None:
    """Cut out the runs of lines that occur earlier in the corpus."""
    drop_duplicate_lines(spark.read.parquet(args.table), args.lines).write.parquet(
        args.to
    )


def add_fingerprints(spark: SparkSession, args: Namespace) -> None:
    """Add to each document a digest that changes little when its text does."""
    docs = spark.read.parquet(args.table)
    docs.withColumn("fingerprint", fingerprint(col("text"))).write.parquet(args.to)


def mix_sources(spark: SparkSession, args: Namespace) -> None:
    """Repeat and thin out the named sources until each has its share of the words."""
    recipe = Recipe(dict(args.weight), args.budget, args.max_repeats, seed=args.seed)
    mix(spark.read.parquet(args.table), recipe).write.parquet(args.to)


def format_chats(spark: SparkSession, args: Namespace) -> None:
    """Write conversations as windows of whole turns, each with its loss mask."""
    budget = Budget(args.tokens, args.history_turns, args.history_tokens)
    build_chat_windows(spark.read.parquet(args.table), budget).write.parquet(args.to)


def pack_sequences(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the documents, and write them as few training sequences of token ids."""
    pieces = tokenize_documents(
        spark.read.parquet(args.table), args.tokens, args.tokenizer, args.end_id
    )
    capacity = Capacity(args.tokens, args.documents, args.attention)
    assemble_sequences(pack(pieces, capacity)).write.parquet(args.to)


def make_shards(spark: SparkSession, args: Namespace) -> None:
    """Write the documents as shuffled shards of about equal bytes, tokens and rows."""
    docs = spark.read.parquet(args.table)
    write_shards(docs, assign_shards(docs, args.shards), args.to)


def build_parser() -> ArgumentParser:
    about = "Turn raw documents into training data for language models."
    top, commands = create_base_parser("orderfeed.llm", about)

    def command(run: Callable[[SparkSession, Namespace], None]) -> Callable:
        name = run.__name__.replace("_", "-")
        one = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        one.add_argument("table", help="the Parquet table to read")
        one.add_argument("--to", required=True, help="the new folder for the result")
        one.set_defaults(run=run)
        return one.add_argument

    option = command(filter_urls)
    for verdict in (ALLOW, BLOCK):
        option(f"--{verdict}", action="append", default=[], metavar="HOST[/PATH]")

    option = command(keep_languages)
    option(
        "--labelled",
        help="a table with text and lang to learn from, by default the input",
    )
    option(
        "--only",
        action="append",
        metavar="LANG",
        help="keep only the languages so named",
    )

    command(remove_copies)

    option = command(remove_near_copies)
    option("--words", type=int, default=5, help="words in a shingle")
    option(
        "--threshold", type=float, default=PathSearch.threshold, help="least similarity"
    )
    option(
        "--recall",
        type=float,
        default=PathSearch.recall,
        help="least chance to find a pair",
    )

    option = command(remove_passages)
    option(
        "--lines", type=int, default=3, help="the fewest lines that count as a passage"
    )

    command(add_fingerprints)

    option = command(mix_sources)
    option(
        "--weight",
        type=_source_weight,
        action="append",
        required=True,
        metavar="SOURCE=N",
    )
    option(
        "--budget",
        type=float,
        default=Recipe.budget,
        help="size of the mix over the input's",
    )
    option(
        "--max-repeats",
        type=int,
        default=Recipe.max_repeats,
        help="most copies of a document",
    )
    option("--seed", type=int, default=Recipe.seed)

    option = command(format_chats)
    option("--tokens", type=int, default=Budget.tokens, help="most tokens in a window")
    option(
        "--history-turns",
        type=int,
        default=Budget.history_turns,
        help="most turns repeated",
    )
    option(
        "--history-tokens",
        type=int,
        default=Budget.history_tokens,
        help="most tokens in those",
    )

    option = command(pack_sequences)
    option("--tokenizer", help="a local file of the tokenizers library")
    option("--end-id", type=int, default=0, help="the id that ends each document")
    option(
        "--tokens", type=int, default=Capacity.tokens, help="most tokens in a sequence"
    )
    option(
        "--documents",
        type=int,
        default=Capacity.documents,
        help="most documents in one",
    )
    option(
        "--attention",
        type=float,
        default=Capacity.attention,
        help="most attention cost, to 1",
    )

    option = command(make_shards)
    option("--shards", type=int, required=True)
    return top


def _source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)
