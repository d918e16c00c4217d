"""Command-line interface for running corpus operators from Parquet to Parquet: ``python -m tillflow.llm --help``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.llm import bpe
from tillflow.llm.documents import DOC_KEY, filter_documents_by_keys, key_columns
from tillflow.llm.exact_dedup import drop_exact_duplicates
from tillflow.llm.jaccard_join import JoinSettings, drop_near_duplicates
from tillflow.llm.language_id import (
    MIN_SCORE,
    filter_by_language_score,
    train_language_model,
)
from tillflow.llm.line_dedup import WINDOW_LINES, remove_repeated_lines
from tillflow.llm.mixing import Margin, mix_to_targets, token_count
from tillflow.llm.secret_scan import find_secrets, redact_secrets
from tillflow.llm.sharding import write_shards
from tillflow.llm.substring_dedup import MIN_WORDS, remove_repeated_substrings
from tillflow.llm.top_k_search import quantize, top_k_inner_products
from tillflow.llm.work import checkpoint_to_parquet
from tillflow.session import build_session, short_lived_work
from tillflow.storage.folders import exists

Command = Callable[[DataFrame, Namespace], None]


def _cmd_filter_languages(docs: DataFrame, args: Namespace) -> None:
    labelled = docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", lit(None).cast("string"))
    filter_by_language_score(
        docs, train_language_model(labelled), args.min_score
    ).write.parquet(args.output)


def _cmd_exact_dedup(docs: DataFrame, args: Namespace) -> None:
    drop_exact_duplicates(docs).write.parquet(args.output)


def _cmd_near_dedup(docs: DataFrame, args: Namespace) -> None:
    drop_near_duplicates(
        docs, JoinSettings(args.shingle_words, args.percent)
    ).write.parquet(args.output)


def _cmd_line_dedup(docs: DataFrame, args: Namespace) -> None:
    remove_repeated_lines(docs, args.window_lines).write.parquet(args.output)


def _cmd_substring_dedup(docs: DataFrame, args: Namespace) -> None:
    remove_repeated_substrings(docs, args.min_words).write.parquet(args.output)


def _cmd_secrets(docs: DataFrame, args: Namespace) -> None:
    (redact_secrets if args.redact else find_secrets)(docs).write.parquet(args.output)


def _cmd_mix(docs: DataFrame, args: Namespace) -> None:
    margins_by_alias = {f"margin_{i}": margin for i, margin in enumerate(args.balance)}
    columns = (
        col(margin.column).alias(name) for name, margin in margins_by_alias.items()
    )
    doc_stats = checkpoint_to_parquet(
        docs.select(*key_columns(), token_count().alias("n_tokens"), *columns)
    )
    margins = [
        Margin(name, margin.weights, margin.exponent)
        for name, margin in margins_by_alias.items()
    ]
    selection = mix_to_targets(
        doc_stats, margins, args.fraction, identity=DOC_KEY, seed=args.seed
    )
    filter_documents_by_keys(docs, selection.filter("selected")).write.parquet(
        args.output
    )


def _cmd_encode(docs: DataFrame, args: Namespace) -> None:
    bpe.encode(docs, bpe.load_vocabulary(args.tokenizer)).drop("text").write.parquet(
        args.output
    )


def _cmd_decode(rows: DataFrame, args: Namespace) -> None:
    bpe.decode(rows, bpe.load_vocabulary(args.tokenizer)).drop(
        "token_ids"
    ).write.parquet(args.output)


def _cmd_shard(docs: DataFrame, args: Namespace) -> None:
    write_shards(docs, args.output, args.shards)


def _cmd_nearest(embeddings: DataFrame, args: Namespace) -> None:
    inputs = embeddings.sparkSession.read.parquet(args.queries), embeddings
    queries, candidates = (
        df.select("vec_id", quantize("embedding").alias("vector")) for df in inputs
    )
    top_k_inner_products(queries, candidates, args.k).write.parquet(args.output)


def parse_margin(text: str) -> Margin:
    """Parse a margin from ``column:exponent`` or ``column:value=weight,value=weight``."""
    column, target = text.split(":", 1)
    if "=" not in target:
        return Margin(column, exponent=float(target))
    value_weights = (entry.rsplit("=", 1) for entry in target.split(","))
    return Margin(column, {value: float(weight) for value, weight in value_weights})


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillflow.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command, summary: str) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        command.add_argument("input", help="Parquet file or folder")
        command.add_argument("output", help="new folder for the result")
        return command

    languages = add_command(
        "keep-languages",
        _cmd_filter_languages,
        "keep the documents that are mostly in one known language",
    )
    languages.add_argument(
        "--labelled",
        help="documents with text and lang to learn from (default: the input)",
    )
    languages.add_argument("--min-score", type=float, default=MIN_SCORE)

    add_command(
        "drop-copies",
        _cmd_exact_dedup,
        "keep one of the texts that are equal but for white space",
    )

    near_dedup = add_command(
        "drop-near-copies",
        _cmd_near_dedup,
        "keep one document of each group of near duplicates",
    )
    near_dedup.add_argument(
        "--shingle-words", type=int, default=JoinSettings.shingle_words
    )
    near_dedup.add_argument(
        "--percent",
        type=int,
        default=JoinSettings.percent,
        help="least Jaccard similarity of a link",
    )

    line_dedup = add_command(
        "strip-lines", _cmd_line_dedup, "remove runs of lines that occurred earlier"
    )
    line_dedup.add_argument("--window-lines", type=int, default=WINDOW_LINES)

    substring_dedup = add_command(
        "strip-passages",
        _cmd_substring_dedup,
        "remove runs of words that occurred earlier",
    )
    substring_dedup.add_argument("--min-words", type=int, default=MIN_WORDS)

    secrets = add_command(
        "secrets", _cmd_secrets, "list the credentials in each document"
    )
    secrets.add_argument(
        "--redact", action="store_true", help="write the documents without them instead"
    )

    mix = add_command(
        "mix", _cmd_mix, "draw a sample whose tokens follow target shares"
    )
    mix.add_argument(
        "--fraction", type=float, required=True, help="share of all tokens to draw"
    )
    balance_help = "such as source:0.5 (an exponent) or lang:en=3,de=1 (weights)"
    mix.add_argument(
        "--balance",
        type=parse_margin,
        nargs="+",
        required=True,
        metavar="MARGIN",
        help=balance_help,
    )
    mix.add_argument("--seed", type=int, default=0)

    encode = add_command("encode", _cmd_encode, "replace text by token_ids")
    decode = add_command("decode", _cmd_decode, "replace token_ids by the decoded text")
    for command in (encode, decode):
        command.add_argument(
            "--tokenizer",
            required=True,
            help="byte-level BPE file of the tokenizers library",
        )

    shard = add_command(
        "shard",
        _cmd_shard,
        "cut the documents into contiguous shards of nearly equal bytes",
    )
    shard.add_argument("--shards", type=int, required=True)

    nearest = add_command(
        "nearest",
        _cmd_nearest,
        "find each query's embeddings with the greatest inner product",
    )
    nearest.add_argument(
        "--queries",
        required=True,
        help="table with vec_id and embedding, like the input",
    )
    nearest.add_argument("-k", type=int, default=5)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Existing output is never overwritten, and intermediate results are removed on exit."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"tillflow.llm {args.command}")
    if exists(spark, args.output):
        raise SystemExit(f"{args.output} exists already")
    with short_lived_work(spark):
        args.run(spark.read.parquet(args.input), args)
