"""Command-line jobs: ``python -m riverbank <job> ...``.

Each job builds (or joins) a Spark session, runs one library job on files and writes or
shows its result.  Results too large to print are written to ``--out`` folders by the
executors; the console only ever shows a bounded preview.

Jobs:

* ``pagerank FILE`` – join PageRank over a text edge list, report written as text;
* ``pregel-rank FILE`` – message-passing PageRank over a numeric edge list;
* ``word-graph FILE`` – the shared-word graph questions over an interval word file;
* ``type-counts DIR`` – sliding-window type counts over a folder of interaction CSV files;
* ``mentions DIR OUT CHECKPOINT`` – the mention feed into a Parquet folder;
* ``activity DIR IDS`` – running action counts for a comma-separated list of user ids;
* ``read-parquet DIR`` – a Parquet folder as a named view, queried with SQL;
* ``statistics ROOT`` – disk and network reports over a folder of counter snapshots.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

PREVIEW_ROWS = 20


def _session(name: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"riverbank-{name}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _emit(df: DataFrame, out: str | None, rows: int = PREVIEW_ROWS) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
        print(f"written to {out}")
    else:
        df.show(rows, truncate=False)


def _pagerank(args: argparse.Namespace) -> None:
    from riverbank.plans.links import run_join_rank_job
    from riverbank.sources.edges import read_edge_lines

    spark = _session("pagerank")
    result = run_join_rank_job(
        spark,
        read_edge_lines(spark, args.file),
        iterations=args.iterations,
        partitions=args.partitions,
        cache=args.cache,
        report_path=args.out,
    )
    print(f"{result.n_rejected} rejected lines; report in {result.report_path}")


def _pregel(args: argparse.Namespace) -> None:
    from riverbank.plans.links import run_pregel_rank_job
    from riverbank.sources.edges import read_edge_lines

    spark = _session("pregel-rank")
    result = run_pregel_rank_job(spark, read_edge_lines(spark, args.file), args.supersteps, report_path=args.out)
    print(f"{result.n_rejected} rejected lines; report in {result.report_path}")


def _word_graph(args: argparse.Namespace) -> None:
    from pyspark.sql import functions as F

    from riverbank.operators import components as cops
    from riverbank.operators import wordclasses as wc
    from riverbank.operators import wordgraph as wg
    from riverbank.sources.words import read_vertex_words

    spark = _session("word-graph")
    vertices = read_vertex_words(spark, args.file).persist()
    print("edges with a larger source:", wc.larger_source_edges(vertices).first()[0])
    top = wc.most_popular_interval(vertices).first()
    print("most popular interval:", None if top is None else tuple(top))
    word = wg.most_popular_word(vertices).first()
    print("most popular word:", None if word is None else tuple(word))
    components = wg.word_graph_components(vertices)
    print("largest component:", cops.largest_component_size(components).first()[0])
    holders = wg.top_word_vertex_count(vertices).first()
    print("intervals holding the top word:", None if holders is None else tuple(holders))
    neighbours = wc.interval_neighbours(vertices)
    _emit(neighbours.select("id", (F.col("neighbor_words") / F.col("n_neighbors")).alias("avg_words")), args.out)


def _type_counts(args: argparse.Namespace) -> None:
    from riverbank.streaming.jobs import start_type_counts

    spark = _session("type-counts")
    query = start_type_counts(
        spark, args.dir, sink=args.sink, checkpoint=args.checkpoint, size=args.size, slide=args.slide,
        trigger=args.trigger, max_files_per_trigger=args.files_per_trigger,
    )
    query.awaitTermination()


def _mentions(args: argparse.Namespace) -> None:
    from riverbank.streaming.jobs import start_mention_feed

    spark = _session("mentions")
    query = start_mention_feed(
        spark, args.dir, args.out, args.checkpoint, every=args.every, max_files_per_trigger=args.files_per_trigger
    )
    query.awaitTermination()


def _activity(args: argparse.Namespace) -> None:
    from riverbank.sources.interactions import members_from_ids
    from riverbank.streaming.jobs import start_watchlist_counts

    spark = _session("activity")
    ids = [int(token) for token in args.ids.replace(" ", "").split(",") if token.lstrip("+-").isdigit()]
    query = start_watchlist_counts(
        spark, args.dir, members_from_ids(spark, ids), sink=args.sink, checkpoint=args.checkpoint,
        every=args.every, max_files_per_trigger=args.files_per_trigger,
    )
    query.awaitTermination()


def _read_parquet(args: argparse.Namespace) -> None:
    from riverbank.sources.files import query_view, read_parquet

    spark = _session("read-parquet")
    _emit(query_view(read_parquet(spark, args.dir), args.view, args.sql or f"SELECT * FROM {args.view}"), None, args.rows)


def _statistics(args: argparse.Namespace) -> None:
    from riverbank.operators import telemetry as tm
    from riverbank.sources.snapshots import read_snapshot_files

    spark = _session("statistics")
    snapshots = read_snapshot_files(spark, args.root).persist()
    disk = snapshots.where(snapshots.snapshot_path.contains("/diskstats/"))
    net = snapshots.where(snapshots.snapshot_path.contains("/dev_stats/"))
    legacy = not args.true_means
    report = tm.io_report(
        tm.disk_averages(tm.snapshot_disk_deltas(disk), legacy=legacy),
        tm.net_averages(tm.snapshot_net_deltas(net), legacy=legacy),
    ).orderBy("run_id")
    _emit(report, args.out, args.rows or report.count())


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m riverbank", description=__doc__.split("\n\n")[0])
    jobs = p.add_subparsers(dest="job", required=True)

    j = jobs.add_parser("pagerank", help="join PageRank over a text edge list")
    j.add_argument("file")
    j.add_argument("--iterations", type=int, default=20)
    j.add_argument("--partitions", type=int)
    j.add_argument("--cache", action="store_true")
    j.add_argument("--out", help="folder for the text report")
    j.set_defaults(run=_pagerank)

    j = jobs.add_parser("pregel-rank", help="message-passing PageRank over a numeric edge list")
    j.add_argument("file")
    j.add_argument("--supersteps", type=int, default=20)
    j.add_argument("--out", help="folder for the text report")
    j.set_defaults(run=_pregel)

    j = jobs.add_parser("word-graph", help="shared-word graph questions over an interval word file")
    j.add_argument("file")
    j.add_argument("--out", help="Parquet folder for the per-interval average neighbour words")
    j.set_defaults(run=_word_graph)

    for name, run, sink_default in (("type-counts", _type_counts, "console"), ("activity", _activity, "console")):
        j = jobs.add_parser(name)
        j.add_argument("dir", help="folder receiving <file_no>.csv interaction files")
        if name == "activity":
            j.add_argument("ids", help="comma-separated user ids")
            j.add_argument("--every", default="5 seconds")
        else:
            j.add_argument("--size", default="60 minutes")
            j.add_argument("--slide", default="30 minutes")
            j.add_argument("--trigger")
        j.add_argument("--sink", default=sink_default, help="console, memory or a Parquet snapshot folder")
        j.add_argument("--checkpoint")
        j.add_argument("--files-per-trigger", type=int)
        j.set_defaults(run=run)

    j = jobs.add_parser("mentions", help="mention feed into a Parquet folder")
    j.add_argument("dir")
    j.add_argument("out")
    j.add_argument("checkpoint")
    j.add_argument("--every", default="10 seconds")
    j.add_argument("--files-per-trigger", type=int)
    j.set_defaults(run=_mentions)

    j = jobs.add_parser("read-parquet", help="query a Parquet folder through a named view")
    j.add_argument("dir")
    j.add_argument("--view", default="data")
    j.add_argument("--sql")
    j.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    j.set_defaults(run=_read_parquet)

    j = jobs.add_parser("statistics", help="disk and network reports over counter snapshots")
    j.add_argument("root", help="the statistics/ folder")
    j.add_argument("--true-means", action="store_true", help="sector fields and true means instead of the legacy figures")
    j.add_argument("--out")
    j.add_argument("--rows", type=int, help="runs to print; all by default")
    j.set_defaults(run=_statistics)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
