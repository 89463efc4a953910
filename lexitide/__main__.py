"""Command line: run ready-made jobs, keep a stored model, and run the counting stream.

    python -m lexitide list
    python -m lexitide run classify_messages --tables DIR --out DIR [--format parquet]
    python -m lexitide train --tables DIR --model DIR [--add]
    python -m lexitide stream --model DIR --stop-words PATH --log DIR --out DIR [--every "5 seconds"] [--drain]
    python -m lexitide board --snapshots DIR [--skip 1]
    python -m lexitide follow --model DIR --stop-words PATH --lines DIR --out DIR [--every "5 seconds"] [--drain]

``train`` fits on ``comments`` and publishes the model; with ``--add`` it adds the
comments to the published one.  ``stream`` counts the records that arrive in a folder
of message-log files until it gets SIGTERM or SIGINT; started again with the same
``--out``, it goes on where it was, with the model version that it began with.
``board`` prints the newest leaderboard of a stream as JSON lines.  ``follow`` does as
``stream`` does, for the lines of raw message files, and counts each file by itself;
``lexitide.streaming.files.file_counts`` reads what it has counted so far.

The session comes from ``SparkSession.builder`` (configure it with
``spark-submit`` options); ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import signal
import sys
import threading

from lexitide.operators import training
from lexitide.plans import jobs
from lexitide.plans.model import TopicModel
from lexitide.session import RECOMMENDED_CONF
from lexitide.sources import messages, model_store
from lexitide.sources.stop_words import stop_word_list
from lexitide.streaming import counts, files


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in jobs.__all__)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="lexitide", description=__doc__.splitlines()[0])
    sub = top.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the ready-made jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding the input tables as <name>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", help="output data source (parquet, json, csv, ...)")
    train = sub.add_parser("train", help="fit on the comments and publish the model")
    train.add_argument("--tables", required=True, help="folder holding comments.parquet and stop_words.parquet")
    train.add_argument("--model", required=True, help="folder of the model's versions")
    train.add_argument("--add", action="store_true", help="add the comments to the published model")
    stream = sub.add_parser("stream", help="count messages per topic until told to stop")
    stream.add_argument("--log", required=True, help="folder that message-log files (Parquet) arrive in")
    stream.add_argument("--keep-seconds", type=float, help="delete snapshots that were replaced so long ago")
    follow = sub.add_parser("follow", help="count the messages of each file per topic until told to stop")
    follow.add_argument("--lines", required=True, help="folder that message lines (Parquet) arrive in")
    for counting in (stream, follow):
        counting.add_argument("--model", required=True, help="folder of the model's versions")
        counting.add_argument("--stop-words", required=True, help="Parquet table with a column word")
        counting.add_argument("--out", required=True, help="folder of the counts and the stream's checkpoint")
        counting.add_argument("--every", default="5 seconds", help="time between micro-batches")
        counting.add_argument("--files", type=int, default=jobs.FILES_PER_BATCH, help="most files in a micro-batch")
        counting.add_argument("--drain", action="store_true", help="stop once everything there is counted")
    board = sub.add_parser("board", help="print a stream's newest leaderboard")
    board.add_argument("--snapshots", required=True, help="the stream's --out folder")
    board.add_argument("--skip", type=int, default=0, help="places to leave out at the top")
    return top


def train(spark, args: argparse.Namespace) -> None:
    if args.add:
        stored = model_store.read_model(spark, args.model)
        model = TopicModel.updated(*stored, jobs.comments(spark, args.tables), jobs.stop_words(spark, args.tables))
        model_store.publish_model(model.totals, training.index_json(model.postings), args.model)
    else:
        jobs.fit_and_store(spark, args.tables, args.model)


def stream(spark, args: argparse.Namespace, told: threading.Event) -> None:
    """Count what arrives until ``told`` is set; ``args`` are those of ``stream`` or ``follow``."""
    model = counts.model_of_stream(spark, args.model, args.out)
    stops = stop_word_list(spark.read.parquet(args.stop_words))
    if args.command == "follow":
        source = messages.read_lines_stream(spark, args.lines, args.files)
        counter = files.FileCounter(model, stops, args.out)
    else:
        source = messages.read_log_stream(spark, args.log, args.files)
        counter = counts.TopicCounter(model, stops, args.out, write_labels=False, keep_seconds=args.keep_seconds)
    query = counts.start_topic_counts(
        source, counter, f"{args.out}/_checkpoint", available_now=args.drain, processing_time=args.every
    )
    while not query.awaitTermination(1):
        if told.is_set():
            query.stop()


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        print(*job_names(), sep="\n")
        return 0

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"lexitide-{args.command}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if args.command == "run":
        result = getattr(jobs, f"{args.job}_job")(spark, args.tables)
        result.write.mode("overwrite").format(args.format).save(args.out)
    elif args.command == "train":
        train(spark, args)
    elif args.command in ("stream", "follow"):
        told = threading.Event()
        for number in (signal.SIGTERM, signal.SIGINT):
            signal.signal(number, lambda *_: told.set())
        stream(spark, args, told)
    else:
        for line in counts.read_board(spark, args.snapshots, args.skip).orderBy("rank").toJSON().collect():
            print(line)
    return 0


if __name__ == "__main__":
    sys.exit(main())
