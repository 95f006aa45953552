"""Equipment-failure analytics on Spark.

The exit status is 0 on success, 1 if data failed validation, and 2 if a job could not run.
"""

import argparse
import json
import pkgutil
import sys
import traceback
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.assistant.index import build_index, load_index
from millwright.assistant.terms import default_stop_words
from millwright.jobs import (
    analytics,
    answering,
    feature_study,
    ingest,
    quality,
    store,
    training,
    upload_reports,
)
from millwright.models.artifacts import load_artifact
from millwright.models.examples import SHARD_ROWS, prepare_examples
from millwright.models.scoring import score_with_both, with_failure_risk
from millwright.operators.top_matches import Cutoff
from millwright.plans.catalog import discover_queries
from millwright.session import create_session
from millwright.sources.csv_tables import (
    PROCESSED_CSV,
    read_processed_csv,
    read_raw_csv,
)
from millwright.sources.folders import read_text_folder
from millwright.sources.storage import exists, require_path
from millwright.sources.tables import read_table, stream_table
from millwright.sources.versions import VersionedFolder, resolve_current_version
from millwright.streaming.assistant import start_answering, start_indexing
from millwright.streaming.failure_rates import start_failure_rates
from millwright.streaming.readings import start_cleaning, start_daily_quality
from millwright.streaming.scoring import start_scoring

EXIT_VALIDATION_FAILED = 1
EXIT_RUN_ERROR = 2

_MAX_DISPLAY_ROWS = 50

_TRAINERS = {
    "classical": training.train_classical_models,
    "neural": training.train_neural_classifier,
    "detector": training.train_anomaly_detector,
}
# Stream name -> source table.
_STREAM_INPUTS = {
    "clean": "raw_readings",
    "daily-quality": "raw_readings",
    "failure-rates": "observations",
    "score": "scoring_requests",
    "answer": "chat_messages",
    "index": "manual_files",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(create_session(args.master), args) or 0
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
    except Exception:
        # An uncaught exception would exit with status 1, which is reserved for validation failures.
        traceback.print_exc()
    return EXIT_RUN_ERROR


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Validate each CSV upload in a directory and publish the files that pass."""
    result = ingest.ingest_uploads(
        _read_uploads(spark, args.input),
        _resolve_output_path(args),
        args.folder_per_file,
    )
    _show(result.findings.orderBy("severity", "file_name"))
    status_counts = dict(result.summary.groupBy("status").count().collect())
    print(
        ", ".join(
            f"{count} {status}" for status, count in sorted(status_counts.items())
        )
    )
    return 0 if set(status_counts) == {"passed"} else EXIT_VALIDATION_FAILED


def _process(spark: SparkSession, args: Namespace) -> int:
    """Validate CSV files that share a header as one dataset of any size, and publish it if it passes."""
    raw_df = read_raw_csv(spark, args.input)
    report = quality.process_data_set(
        raw_df, _resolve_output_path(args), args.max_missing_pct
    )
    _show(report.filter(F.col("violations") > 0))
    return 0 if report.first().passed else EXIT_VALIDATION_FAILED


def _assess_quality(spark: SparkSession, args: Namespace) -> None:
    """Profile and validate the deliveries in a table of raw lines, and publish those that pass."""
    summary = quality.assess_deliveries(_read_table(spark, args.input), args.output)[
        "summary"
    ]
    _show(summary.groupBy("validation_passed").count())


def _build_store(spark: SparkSession, args: Namespace) -> None:
    """Build the relational store from the output of ingest or process, or from a table of typed batches."""
    csv_path = f"{resolve_current_version(spark, args.input)}/{PROCESSED_CSV}"
    readings = (
        read_processed_csv(spark, csv_path)
        if exists(spark, csv_path)
        else _read_table(spark, args.input)
    )
    if "batch_id" not in readings.columns:
        source = (
            F.col("file_name") if "file_name" in readings.columns else F.lit(args.input)
        )
        readings = readings.withColumn("batch_id", source)
    new_store, rejected_batches = store.build_store(readings, args.store)
    _show(rejected_batches)
    print(f"Loaded {new_store.observations.count()} observations")


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a table of raw lines into a copy of the store's readings."""
    tables = store.upsert_readings(
        store.open_store(spark, args.store), _read_table(spark, args.input), args.output
    )
    _show(tables["readings"].groupBy("origin").count())
    print(f"Rejected {tables['rejected'].count()} invalid lines")


def _preview_reports(spark: SparkSession, args: Namespace) -> None:
    """Preview the twelve standard reports over a store."""
    count = analytics.show_reports(
        analytics.run_reports(store.open_store(spark, args.store), args.preview_rows)
    )
    print(f"\nRan {count} reports")


def _report_on_uploads(spark: SparkSession, args: Namespace) -> int:
    """Validate a directory of CSV uploads, load those that pass into a new store, and preview its reports."""
    tables = upload_reports.report_on_uploads(
        _read_uploads(spark, args.input), args.output, args.preview_rows
    )
    _show(tables["left_out"].orderBy("stage", "file_name"))
    analytics.show_reports(tables["reports"])
    return 0 if tables["left_out"].isEmpty() else EXIT_VALIDATION_FAILED


def _explore_history(spark: SparkSession, args: Namespace) -> None:
    """Run exploratory analysis on labelled historical data and publish the reports and the feature table."""
    _show(
        feature_study.study_features(_read_table(spark, args.input), args.output)[
            "screening"
        ]
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on labelled historical data and publish it with its reports."""
    is_classical = args.kind == "classical"
    examples = prepare_examples(
        _read_table(spark, args.input), not is_classical, shard_rows=args.shard_rows
    )
    trained_model = _TRAINERS[args.kind](
        examples, **({"search_rows": args.search_rows} if is_classical else {})
    )
    _show(
        training.evaluate_and_publish(trained_model, examples, args.output)["per_class"]
    )


def _compare_supervised(spark: SparkSession, args: Namespace) -> None:
    """Train four classical classifiers and a neural network, and publish a comparison on the same test set."""
    _show(
        training.compare_supervised_models(
            prepare_examples(_read_table(spark, args.input)), args.output, args.settings
        )
    )


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Compare a saved neural network and anomaly detector on the test split of the dataset they were trained on."""
    examples = prepare_examples(
        _read_table(spark, args.input), unlabelled_as_healthy=True
    )
    _show(training.compare_saved_models(examples, [args.classifier, args.detector]))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of requests with a saved classifier and, optionally, a saved anomaly detector."""
    requests = _read_table(spark, args.input).distinct()
    if args.detector:
        scores, _ = score_with_both(requests, args.classifier, args.detector)
    else:
        scores = with_failure_risk(requests, load_artifact(spark, args.classifier))
    _show(_publish(scores, args.output, "scores").groupBy("status").count())


def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Build the search index from a directory of Markdown manuals."""
    stop_words = (
        _read_table(spark, args.stop_words)
        if args.stop_words
        else default_stop_words(spark)
    )
    index = build_index(
        read_text_folder(spark, args.input, "*.md"), stop_words, args.output
    )
    print(f"Indexed {index.chunks.count()} chunks")


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Build prompts and answers for a table of chat messages using a search index and an optional language model."""
    requests = _read_table(spark, args.requests) if args.requests else None
    model_factory = pkgutil.resolve_name(args.model) if args.model else None
    messages = _read_table(spark, args.input)
    answers = answering.answer_messages(
        messages, args.index, args.output, requests, args.top_k, model_factory
    )
    _show(answers.groupBy("mode").count())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming query over a directory of the standard tables."""
    if args.name in ("score", "answer") and not args.using:
        raise ValueError(
            f"The {args.name} stream needs --using with the path of its model or index"
        )
    stream_df = stream_table(spark, args.input, _STREAM_INPUTS[args.name])
    sink_args = (args.output, args.every)
    match args.name:
        case "clean":
            query = start_cleaning(stream_df, *sink_args)
        case "daily-quality":
            query = start_daily_quality(stream_df, *sink_args)
        case "failure-rates":
            failures = stream_table(spark, args.input, "failures")
            query = start_failure_rates(
                stream_df,
                failures,
                read_table(spark, args.input, "products"),
                *sink_args,
            )
        case "score":
            query = start_scoring(stream_df, args.using, *sink_args)
        case "answer":
            query = start_answering(
                stream_df, load_index(spark, args.using), *sink_args
            )
        case _:
            query = start_indexing(
                stream_df, read_table(spark, args.input, "stop_words"), *sink_args
            )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of the standard tables."""
    result = discover_queries()[args.name](spark, args.input)
    _show(_publish(result, args.output, args.name) if args.output else result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millwright", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    ingest_parser = add_command("ingest", _ingest, "input")
    process_parser = add_command("process", _process, "input")
    for subparser in (ingest_parser, process_parser):
        subparser.add_argument("--output", metavar="PATH")
        subparser.add_argument(
            "--validate-only", action="store_true", help="report, but publish nothing"
        )
    ingest_parser.add_argument(
        "--folder-per-file", action="store_true", help="keep each upload's rows apart"
    )
    process_parser.add_argument(
        "--max-missing-pct", type=float, default=0.0, help="allowed share per column"
    )

    add_command("quality", _assess_quality, "input", "output")
    add_command("build-store", _build_store, "input", "store")
    add_command("upsert", _upsert, "input", "store", "output")
    upload_reports_parser = add_command(
        "uploads-to-reports", _report_on_uploads, "input", "output"
    )
    for subparser in (
        add_command("reports", _preview_reports, "store"),
        upload_reports_parser,
    ):
        subparser.add_argument(
            "--preview-rows", type=int, default=analytics.PREVIEW_ROWS
        )

    add_command("study", _explore_history, "input", "output")
    subparser = add_command("train", _train, "input", "output")
    subparser.add_argument("kind", choices=_TRAINERS)
    subparser.add_argument(
        "--shard-rows",
        type=int,
        default=SHARD_ROWS,
        help="rows per task; grows up to 40-fold",
    )
    subparser.add_argument(
        "--search-rows",
        type=int,
        help="sample so many rows per trial fit instead of using all",
    )
    subparser = add_command(
        "compare-supervised", _compare_supervised, "input", "output"
    )
    subparser.add_argument(
        "--settings",
        type=json.loads,
        help='tuned settings, e.g. {"random_forest": {"trees": 400}}',
    )
    add_command("compare", _compare, "input", "classifier", "detector")
    subparser = add_command("score", _score, "input", "classifier", "output")
    subparser.add_argument("--detector", metavar="PATH")

    subparser = add_command("index", _build_index, "input", "output")
    subparser.add_argument(
        "--stop-words",
        metavar="PATH",
        help="table of words; by default Spark's English list",
    )
    subparser = add_command("answer", _answer, "input", "index", "output")
    subparser.add_argument(
        "--requests",
        metavar="PATH",
        help="scoring requests, whose inputs enter the prompts",
    )
    subparser.add_argument(
        "--top-k", type=int, default=Cutoff.top_k, help="most passages per message"
    )
    subparser.add_argument(
        "--model",
        metavar="MODULE:FUNCTION",
        help="returns a function of instructions and prompt",
    )

    subparser = add_command("stream", _stream, "input", "output")
    subparser.add_argument("name", choices=_STREAM_INPUTS)
    subparser.add_argument(
        "--using", metavar="PATH", help="the saved classifier, or the search index"
    )
    subparser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. every '1 minute'"
    )

    subparser = add_command("query", _query, "input")
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument("--output", metavar="PATH")
    return parser


def _resolve_output_path(args: Namespace) -> str | None:
    if not args.validate_only and not args.output:
        raise ValueError("Give --output, or --validate-only")
    return None if args.validate_only else args.output


def _read_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    files = read_text_folder(spark, input_dir, "*.[cC][sS][vV]")
    if files.isEmpty():
        raise ValueError(f"There is no CSV file at {input_dir}")
    return files


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path, "Table")
    return spark.read.parquet(path)


def _publish(df: DataFrame, output: str, name: str) -> DataFrame:
    return VersionedFolder(df.sparkSession, output).publish({name: df})[name]


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)
