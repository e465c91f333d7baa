"""Run a corpus job on a folder of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import (
    jaccard,
    mixing,
    packing,
    quality,
    queries,
    secret_scan,
    substrings,
)
from orderloom.llm.secret_findings import generate_synthetic_findings
from orderloom.session import build_session
from orderloom.sources import storage
from orderloom.sources.exports import read_export


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    spark = build_session()
    # Fail fast: Spark also rejects an existing path, but only after most of the work is done.
    if storage.exists(spark, output_path):
        parser.error(f"{output_path} exists already")
    job(spark, **options).write.parquet(output_path)


def fluent(spark: SparkSession, data_dir: str, quantile: float) -> DataFrame:
    """Filter out low-quality documents by comparing their perplexity with trusted documents."""
    trusted_ids = queries.read_trusted_ids(spark, data_dir)
    return quality.drop_low_quality(
        _read_documents(spark, data_dir), trusted_ids, quantile
    )


def distinct(
    spark: SparkSession, data_dir: str, words: int, threshold: float
) -> DataFrame:
    """Deduplicate documents, keeping the first of each near-duplicate group."""
    return jaccard.drop_near_duplicates(
        _read_documents(spark, data_dir), words, threshold
    )


def without_repeats(spark: SparkSession, data_dir: str, length: int) -> DataFrame:
    """Remove substrings seen in earlier documents and return each document's remaining bytes."""
    return substrings.remove_repeats(_read_documents(spark, data_dir), length=length)


def redacted(spark: SparkSession, data_dir: str, findings: str | None) -> DataFrame:
    """Redact credentials in the documents."""
    training_df = (
        spark.read.parquet(findings) if findings else generate_synthetic_findings(spark)
    )
    forest = secret_scan.SecretForest.train(training_df)
    return secret_scan.redact_secrets(
        _read_documents(spark, data_dir), forest, length="n_chars"
    )


def mixed(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Resample documents to match the target source weights, in random order."""
    return mixing.mix_sources(_read_documents(spark, data_dir), **settings)


def packed(
    spark: SparkSession, data_dir: str, tokenizer: str | None, **settings
) -> DataFrame:
    """Tokenize all documents and pack the token ids into sequences."""
    tokenizer = tokenizer or queries.resolve_tokenizer_path()
    return packing.pack_documents(
        _read_documents(spark, data_dir), tokenizer, **settings
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "documents")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m orderloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Callable[..., DataFrame]) -> Callable[..., object]:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "data_dir", help="the folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_option = add_command("filter", fluent)
    add_option(
        "--quantile",
        type=float,
        default=0.99,
        help="of the good documents' perplexities",
    )
    add_option = add_command("dedup", distinct)
    add_option("--words", type=int, default=5, help="in a shingle")
    add_option(
        "--threshold",
        type=float,
        default=0.8,
        help="the least Jaccard similarity of a link",
    )
    add_option = add_command("cut-repeats", without_repeats)
    add_option(
        "--length",
        type=int,
        default=50,
        help="the bytes of the shortest passage to cut",
    )
    add_option = add_command("redact", redacted)
    add_option(
        "--findings", help="reviewed findings: value, before, after, path and is_secret"
    )
    add_option = add_command("mix", mixed)
    add_option(
        "--weights",
        type=json.loads,
        help='by source, such as {"books": 0.3, "web": 0.7}',
    )
    add_option(
        "--epochs",
        type=float,
        default=1.0,
        help="the size of the mix, relative to the input",
    )
    add_option("--seed", type=int, default=0)
    add_option = add_command("pack", packed)
    add_option("--tokenizer", help="a JSON file of the tokenizers library")
    add_option("--capacity", type=int, default=2048, help="the tokens of a sequence")
    add_option(
        "--end-id", type=int, default=0, help="the token that follows every document"
    )
    add_command("shard", queries.document_shards)
    add_command("chats", queries.formatted_chats)
    add_command("neighbours", queries.nearest_vectors)
    add_command("dedup-vectors", queries.near_duplicate_vectors)
    return parser


if __name__ == "__main__":
    main()
