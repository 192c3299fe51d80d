"""Prepare a text corpus step by step. Each command reads one directory and writes a new one."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import MISSING, dataclass, fields
from typing import Any, NamedTuple, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import (
    decontamination,
    html_text,
    jaccard,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    secrets,
    sharding,
    warc,
)
from spokehouse.session import build_session
from spokehouse.sources.folders import Folder


@dataclass(frozen=True)
class Job:
    """A command's Spark session and parsed arguments. ``settings`` is its operator's config."""

    spark: SparkSession
    arguments: argparse.Namespace
    settings: Any

    def read(self, table: str = "input") -> DataFrame:
        return self.spark.read.parquet(getattr(self.arguments, table))

    def write(self, df: DataFrame) -> None:
        df.write.parquet(self.arguments.output)


def archive(job: Job) -> None:
    """Write pages (page_id, url, html) as WARC files, deduplicating identical payloads."""
    warc.write_archives(job.read(), job.arguments.output)


def unpack(job: Job) -> None:
    """Extract HTML pages from a directory of WARC files."""
    records = warc.read_records(job.spark, job.arguments.input)
    job.write(warc.extract_html_pages(warc.assemble_captures(records)))


def extract(job: Job) -> None:
    """Convert pages to documents, with the main content as text and the URL host as source."""
    pages = html_text.extract_main_text(job.read(), job.settings)
    source_expr = "try_parse_url(url, 'HOST') AS source"
    job.write(pages.selectExpr("page_id AS doc_id", "text", source_expr, "url"))


def clean(job: Job) -> None:
    """Remove boilerplate and low-quality lines, and drop documents that lose too much text."""
    job.write(quality_rules.clean_documents(job.read(), job.settings))


def score(job: Job) -> None:
    """Train a quality model on labels (doc_id, quality) and score each document."""
    docs = job.read()
    labels = job.read("labels").selectExpr("doc_id", "quality AS label")
    job.write(quality_model.fit_quality_model(docs, labels).score(docs))


def deduplicate(job: Job) -> None:
    """Keep one document from each group of exact and near duplicates."""
    job.write(jaccard.drop_near_duplicates(job.read(), job.settings))


def decontaminate(job: Job) -> None:
    """Drop documents that contain a benchmark item (item_id, text)."""
    job.write(
        decontamination.drop_contaminated(
            job.read(), job.read("benchmark"), job.settings
        )
    )


def redact(job: Job) -> None:
    """Redact credentials that appear to be live, keeping widely copied examples."""
    job.write(secrets.redact_secrets(job.read(), job.settings).drop("spans"))


def sanitise(job: Job) -> None:
    """Mask PII: addresses, numbers and the terms that could disclose them."""
    job.write(personal_data.sanitise(job.read(), job.settings).drop("spans"))


def mix(job: Job) -> None:
    """Downsample large sources and upsample small ones."""
    job.write(mixing.mix_sources(job.read(), job.settings))


def shard(job: Job) -> None:
    """Partition documents into shards balanced by length, one directory per shard."""
    sharding.write_shards(
        sharding.assign_shards(job.read(), job.settings), job.arguments.output
    )


class Command(NamedTuple):
    """A subcommand's handler, the dataclass that defines its options, and its extra input tables."""

    run: Callable[[Job], None]
    settings: type | None = None
    tables: Sequence[str] = ()


COMMANDS = (
    Command(archive),
    Command(unpack),
    Command(extract, html_text.LineBlocks),
    Command(clean, quality_rules.QualityRules),
    Command(score, tables=["labels"]),
    Command(deduplicate, jaccard.PartEnum),
    Command(decontaminate, decontamination.Containment, ["benchmark"]),
    Command(redact, secrets.Ownership),
    Command(sanitise, personal_data.Disclosure),
    Command(mix, mixing.Temperature),
    Command(shard, sharding.Ring),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the settings are invalid or the output already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    run, settings_cls, _ = args.command
    try:
        settings = settings_cls and settings_cls(
            *(getattr(args, field.name) for field in fields(settings_cls))
        )
    except ValueError as exc:
        parser.error(str(exc))
    spark = SparkSession.getActiveSession() or build_session(
        f"spokehouse-{run.__name__}"
    )
    if Folder(spark, args.output).holds(""):
        parser.error(f"{args.output} exists already")
    run(Job(spark, args, settings))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse.llm.cli", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.run.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        for table in command.tables:
            subparser.add_argument(f"--{table}", required=True, metavar="PARQUET")
        if command.settings:
            _add_settings_arguments(subparser, command.settings)
    return parser


def _add_settings_arguments(
    parser: argparse.ArgumentParser, settings_cls: type
) -> None:
    group = parser.add_argument_group("settings", settings_cls.__doc__)
    hints = get_type_hints(settings_cls)
    for field in fields(settings_cls):
        hint = hints[field.name]
        required = field.default is MISSING
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=(get_args(hint) or [hint])[0],
            nargs="*" if get_origin(hint) is Sequence else None,
            required=required,
            default=field.default,
            help=None if required else "default: %(default)s",
        )
