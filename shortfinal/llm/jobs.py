"""Command-line jobs for the corpus operators. Each reads a Parquet table and writes a new one.

Jobs that write documents preserve all input columns, so they can be chained in any order, and an
interrupted pipeline can resume from its last complete table. The output folder must not exist.
"""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, lit, octet_length, xxhash64

from shortfinal.cli.options import OPTIONS, setting
from shortfinal.cluster import start_session
from shortfinal.llm import queries, simhash
from shortfinal.llm.language import fit_language_model, filter_by_language
from shortfinal.llm.mixing import resample_documents
from shortfinal.llm.packing import assemble_sequences, pack_pieces
from shortfinal.llm.pii import fit_span_classifier, redact_pii
from shortfinal.llm.quality_classifier import fit_quality_classifier, score_quality
from shortfinal.llm.quality_rules import filter_by_quality
from shortfinal.llm.secret_scan import find_secrets
from shortfinal.llm.sharding import assign_shards, write_shards
from shortfinal.llm.tokens import tokenize_documents
from shortfinal.llm.top_k import quantize, top_inner_products
from shortfinal.sources.folders import Folder

Action = Callable[[DataFrame, Namespace], None]


class Job(NamedTuple):
    """The action to run on a job's input table, and the job's ``argparse`` option specs."""

    action: Action
    options: dict[str, dict]


JOBS: dict[str, Job] = {}


def job(**options: dict) -> Callable[[Action], Action]:
    """Register a function as a job under its own name, using its docstring as the help text."""

    def register(action: Action) -> Action:
        JOBS[action.__name__.replace("_", "-")] = Job(action, options)
        return action

    return register


def _required_option(help_text: str, **kwargs) -> dict:
    return {"required": True, "help": help_text, **kwargs}


def _option_with_default(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default {default})",
    }


@job(
    examples={"help": "table of text and lang to learn from (default: the input)"},
    languages={
        "nargs": "+",
        "help": "the languages to keep (default: all learned ones)",
    },
    min_score=_option_with_default(
        queries.MIN_LANGUAGE_SCORE, "least probability of the language"
    ),
)
def filter_languages(docs: DataFrame, given: Namespace) -> None:
    """Keep documents confidently identified as one of the requested languages."""
    training_df = (
        docs.sparkSession.read.parquet(given.examples) if given.examples else docs
    )
    model = fit_language_model(training_df)
    filter_by_language(docs, model, given.min_score, given.languages).write.parquet(
        given.output
    )


@job(
    min_probability=_option_with_default(
        0.5, "least probability that a document is good"
    )
)
def filter_quality(docs: DataFrame, given: Namespace) -> None:
    """Filter documents by the combined votes of the quality rules; requires no labels."""
    filter_by_quality(docs, given.min_probability).write.parquet(given.output)


@job(
    labels=_required_option("table of doc_id and quality, 1 for good and 0 for bad"),
    threshold=_option_with_default(
        queries.QUALITY_THRESHOLD, "least score that is predicted good"
    ),
)
def score_documents(docs: DataFrame, given: Namespace) -> None:
    """Score every document with a quality classifier trained on the labelled ones."""
    classifier = fit_quality_classifier(
        docs, docs.sparkSession.read.parquet(given.labels)
    )
    score_quality(docs, classifier, given.threshold).write.parquet(given.output)


@job(
    shingle_words=_option_with_default(simhash.SHINGLE_WORDS, "words per shingle"),
    max_distance=_option_with_default(
        simhash.MAX_DISTANCE, "most bits in which near duplicates differ"
    ),
)
def deduplicate(docs: DataFrame, given: Namespace) -> None:
    """Remove exact and near duplicates, keeping one document per group."""
    deduplicated_df = simhash.drop_near_duplicates(
        docs, given.shingle_words, given.max_distance
    )
    deduplicated_df.write.parquet(given.output)


@job(
    min_probability=_option_with_default(
        0.5, "probability above which a doubtful span is replaced too"
    )
)
def redact(docs: DataFrame, given: Namespace) -> None:
    """Replace PII with placeholders so that a model cannot learn it."""
    classifier = fit_span_classifier(docs)
    redact_pii(docs, classifier, given.min_probability).write.parquet(given.output)


@job()
def list_secrets(docs: DataFrame, given: Namespace) -> None:
    """List the location of each suspected credential, without copying the credential itself."""
    find_secrets(docs).select("doc_id", inline("spans")).write.parquet(given.output)


@job(
    weights=_required_option(
        "other sources are left out", nargs="+", type=setting, metavar="SOURCE=N"
    ),
    budget_share=_option_with_default(
        queries.BUDGET_SHARE, "words of the mix per word of the input"
    ),
    max_epochs=_option_with_default(queries.MAX_EPOCHS, "most copies of a document"),
    seed=_option_with_default(0, "decides the draw"),
)
def mix(docs: DataFrame, given: Namespace) -> None:
    """Resample documents so that each source has its target share of the word count."""
    weights = {source: float(weight) for source, weight in given.weights}
    mixed_df = resample_documents(
        docs, weights, given.budget_share, given.max_epochs, given.seed
    )
    mixed_df.write.parquet(given.output)


@job(
    tokenizer=_required_option("JSON file of the tokenizers library"),
    end_id=_required_option("the id that ends a document", type=int),
    length=_option_with_default(queries.SEQUENCE_TOKENS, "most tokens in a sequence"),
)
def pack(docs: DataFrame, given: Namespace) -> None:
    """Tokenize documents and pack them into training sequences, minimising unused capacity."""
    pieces_df = tokenize_documents(docs, given.tokenizer, given.end_id, given.length)
    packed_df = pack_pieces(pieces_df.select("doc_id", "length", "ids"), given.length)
    assemble_sequences(packed_df).write.parquet(given.output)


@job(shards=_option_with_default(queries.SHARDS, "number of shards"))
def shard(docs: DataFrame, given: Namespace) -> None:
    """Write shards of similar byte size for parallel readers; identical texts share a shard."""
    text = coalesce("text", lit(""))
    record_bytes = octet_length(text).cast("long") + queries.RECORD_OVERHEAD_BYTES
    write_shards(
        assign_shards(docs, given.shards, record_bytes, xxhash64(text)), given.output
    )


@job(
    queries=_required_option("table of vec_id and embedding to search for"),
    count=_option_with_default(queries.NEIGHBOURS, "results per query"),
    scale=_option_with_default(
        queries.EMBEDDING_SCALE, "steps per unit to which components are rounded down"
    ),
)
def search(embeddings: DataFrame, given: Namespace) -> None:
    """Run an exact top-k inner product search over the embeddings for each query."""
    query_df, corpus_df = (
        df.select("vec_id", quantize("embedding", given.scale).alias("embedding"))
        for df in (embeddings.sparkSession.read.parquet(given.queries), embeddings)
    )
    top_inner_products(query_df, corpus_df, given.count).write.parquet(given.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per registered job."""
    parser = argparse.ArgumentParser(prog="shortfinal.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    common_options = {
        "input": _required_option("the Parquet table to read"),
        "output": _required_option("a new folder for the result"),
        "conf": OPTIONS["--conf"],
    }
    for name, (action, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option, kwargs in (common_options | options).items():
            subparser.add_argument("--" + option.replace("_", "-"), **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its input and output row counts as JSON."""
    given = build_parser().parse_args(argv)
    spark = start_session(f"shortfinal {given.job}", dict(given.conf or ()))
    if Folder(spark, given.output).exists():
        raise FileExistsError(f"the output folder exists already: {given.output}")
    input_df = spark.read.parquet(given.input)
    JOBS[given.job].action(input_df, given)
    # A placeholder schema skips inference, so an output with no data files can still be counted.
    output_df = spark.read.schema("absent INT").parquet(given.output)
    print(json.dumps({"read": input_df.count(), "written": output_df.count()}))
