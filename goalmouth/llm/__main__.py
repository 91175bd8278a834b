"""CLI entry point: `python -m goalmouth.llm <command> ...`. Tables are stored as Parquet and never overwritten."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from goalmouth.llm import (
    chat,
    decontamination,
    html_text,
    packing,
    quality,
    simhash,
    token_counts,
    token_files,
    warc,
)
from goalmouth.llm.urls import classify_urls, mine_url_rules
from goalmouth.session import build_session


def _read_archives(folder: str) -> DataFrame:
    """Read records from a directory of WARC files, reassembling segmented records."""
    return warc.read_archives(SparkSession.active(), folder)


# Maps each command to its operator and keyword arguments. The operator's result is written to `output`.
_COMMANDS = {
    "read-archives": (_read_archives, "folder output"),
    "write-archives": (warc.write_archives, "pages folder"),
    "mine-url-rules": (mine_url_rules, "examples output"),
    "judge-urls": (classify_urls, "pages listed mined output"),
    "extract-text": (html_text.extract_text, "pages output"),
    "filter-quality": (quality.drop_low_quality, "docs output"),
    "deduplicate": (simhash.drop_near_duplicates, "docs output"),
    "decontaminate": (decontamination.drop_contaminated, "docs items output"),
    "format-chats": (chat.format_conversations, "turns output"),
    "count-tokens": (token_counts.count_tokens, "docs tokenizer_path output"),
    "pack": (packing.pack_documents, "docs tokenizer_path output --length --end-id"),
    "write-tokens": (
        token_files.write_token_files,
        "docs tokenizer_path folder --end-id",
    ),
}

_TABLES = {
    "docs": "doc_id and text, and for quality lang and source",
    "pages": "page_id, url and html",
    "items": "item_id and text",
    "turns": "conv_id, turn, role and text",
    "examples": "url and bad",
    "listed": "verdict, host and path",
    "mined": "the result of mine-url-rules",
}

_ARGUMENTS = {
    **{name: {"help": f"a table with {columns}"} for name, columns in _TABLES.items()},
    "output": {"help": "a new folder for the resulting table"},
    "folder": {"help": "the folder of the files"},
    "tokenizer_path": {"help": "a tokenizers (.json) or sentencepiece (.model) file"},
    "--length": {"help": "the tokens in a sequence", "type": int, "default": 1024},
    "--end-id": {
        "help": "the id that ends each document",
        "type": int,
        "required": True,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator with its default settings."""
    parser = argparse.ArgumentParser(
        prog="python -m goalmouth.llm", description="Prepare text for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (operator, arg_names) in _COMMANDS.items():
        summary = inspect.getdoc(operator).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(operator=operator)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    args = vars(parser.parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    operator = args.pop("operator")
    output_path = args.pop("output", None)
    result = operator(
        **args
        | {
            name: spark.read.parquet(args[name])
            for name in args.keys() & _TABLES.keys()
        }
    )
    if output_path:
        result.write.parquet(output_path)


if __name__ == "__main__":
    main()
