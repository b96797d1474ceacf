"""Run a job or a pipeline from the command line.

    python -m tickwire.cli --list
    python -m tickwire.cli quote_minute_bars /data/quotes /out/bars
    python -m tickwire.cli keyed_table /data/quotes /tables/keyed --checkpoint /checkpoints/keyed

A job's result is written to the output path (Parquet by default, overwriting
it). With ``--checkpoint``, the name is that of a pipeline: it reads the topic
where the last run on that checkpoint stopped, works off what has arrived
and ends, or goes on with ``--every``. With ``--kafka``, the source is a
comma-separated list of topics on those servers instead of a folder. The same
arguments work with ``spark-submit --py-files tickwire.zip tickwire/cli.py``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tickwire.plans import flows, pipelines, reports
from tickwire.sources.topic import from_kafka, read_topic, topic_options

# Each takes (spark, records, output, checkpoint, trigger).
PIPELINES = {
    "keyed_table": lambda spark, records, out, cp, trigger: pipelines.run_keyed_table(
        spark, records, f"{out}/table", f"{out}/rejected", cp, trigger),
    "cell_table": lambda spark, records, out, cp, trigger: pipelines.run_cell_table(spark, records, out, cp, trigger),
    "documents": lambda spark, records, out, cp, trigger: pipelines.run_documents(spark, records, out, cp, trigger=trigger),
    "text_log": lambda spark, records, out, cp, trigger: pipelines.run_text_log(records, out, cp, trigger=trigger),
    "console": lambda spark, records, out, cp, trigger: pipelines.run_console(records, cp, trigger=trigger),
    "quote_history": lambda spark, records, out, cp, trigger: pipelines.run_quote_history(records, out, cp, trigger),
}


def jobs() -> dict:
    """Named jobs: public functions of (spark, folder) in the job modules."""
    found = {}
    for module in (reports, flows):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def topic_stream(spark: SparkSession, source: str, kafka: str | None) -> DataFrame:
    """The topic from its earliest offset: the table in the folder ``source``, or its Kafka topics."""
    if kafka:
        return from_kafka(spark.readStream.format("kafka").options(**topic_options(kafka, source.split(","))).load())
    return read_topic(spark, source, topics=None, streaming=True)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwire", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="name of a job or pipeline, see --list")
    parser.add_argument("source", nargs="?", help="data folder holding <table>.parquet, or topics with --kafka")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format of a job (default parquet)")
    parser.add_argument("--checkpoint", help="run a pipeline with its progress kept here")
    parser.add_argument("--every", help="keep a pipeline running, with a batch at this interval ('10 seconds')")
    parser.add_argument("--kafka", help="bootstrap servers to read the pipeline's topics from")
    parser.add_argument("--list", action="store_true", help="list jobs and pipelines and exit")
    args = parser.parse_args(argv)
    known = PIPELINES if args.checkpoint else jobs()
    if args.list:
        for name, job in sorted(jobs().items()):
            print(f"{name}: {(job.__doc__ or '').strip().partition(chr(10))[0]}")
        print(f"with --checkpoint: {', '.join(PIPELINES)}")
        return 0
    if not (args.job and args.source and args.output):
        parser.error("job, source and output are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tickwire {args.job}").getOrCreate()
    if args.checkpoint:
        trigger = {"processingTime": args.every} if args.every else None
        PIPELINES[args.job](spark, topic_stream(spark, args.source, args.kafka), args.output, args.checkpoint, trigger)
    else:
        known[args.job](spark, args.source).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
