"""Command-line interface for the corpus operators. Each command writes only to a new output directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayline.llm import queries, sharding, token_store
from quayline.session import session_builder

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.rule_verdicts,
        queries.rule_ablations,
        queries.importance_sample,
        queries.deduplicated_lines,
        queries.near_duplicates,
        queries.fingerprint_likeness,
        queries.mixture_budgets,
        queries.source_mixture,
        queries.piece_round_trip,
        queries.shuffled_shards,
        queries.indexed_tokens,
    )
}


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of raw tables and write its result as Parquet."""
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


def shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Shuffle documents into one folder of Parquet files per shard."""
    sharded_docs = sharding.assign_shards(
        spark.read.parquet(args.documents), args.shards, args.seed
    )
    sharding.write_shards(sharded_docs, args.output)


def tokenize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write documents as raw token ids with an index by doc_id."""
    docs = spark.read.parquet(args.documents)
    token_store.write_tokens(
        docs, args.output, args.tokenizer, args.end_id, args.shards
    )


_CLI_OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "%(choices)s"},
    "--data": {
        "required": True,
        "help": "folder with documents, labels and pages as NAME.parquet",
    },
    "--documents": {
        "required": True,
        "help": "Parquet path of rows with doc_id and text",
    },
    "--shards": {"required": True, "type": int, "help": "how many shards to write"},
    "--seed": {
        "type": int,
        "default": 0,
        "help": "the same seed gives the same shuffle",
    },
    "--tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the id that ends every document",
    },
    "--output": {"required": True, "help": "a folder that does not exist yet"},
}
_COMMANDS = {
    query: ("name", "--data"),
    shard: ("--documents", "--shards", "--seed"),
    tokenize: ("--documents", "--shards", "--tokenizer", "--end-id"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quayline.llm", description="Training data from a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_CLI_OPTIONS[option])
    args = parser.parse_args(argv)
    args.command(session_builder().getOrCreate(), args)
