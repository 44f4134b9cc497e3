"""The command line. Where the topic, the events table and the checkpoints are comes from the environment."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from chainlog.ingest import producers
from chainlog.ingest.dataflow import run_dataflow
from chainlog.ingest.reorgs import merge_reorganizations
from chainlog.operators.decoding import decode_as_transfers
from chainlog.operators.directory import get_labeled_addresses
from chainlog.operators.filters import LogFilter
from chainlog.plans import discover_jobs
from chainlog.session import build_session
from chainlog.settings import Deployment, MissingSetting, catalog_settings
from chainlog.sources import catalog
from chainlog.sources.folders import unique_label
from chainlog.sources.tables import read_table, stream_table
from chainlog.streaming.confirmation import ConfirmedLogs
from chainlog.streaming.consumer import Consumer
from chainlog.streaming.feed_match import FeedMatcher, union_feeds
from chainlog.streaming.jobs import DEFAULT_INTERVAL, StreamJob
from chainlog.streaming.tokens import LiveBalances, SlidingVolume, WalletAlerts
from chainlog.streaming.traffic import (
    ContractSessions,
    RecentDuplicateFilter,
    WindowCounts,
)

logger = logging.getLogger(__name__)

_MONITORS = {
    "window-counts": WindowCounts,
    "sessions": ContractSessions,
    "recent-duplicates": RecentDuplicateFilter,
    "sliding-volume": SlidingVolume,
    "balances": LiveBalances,
    "confirmed-logs": ConfirmedLogs,
}


def consume(site: Deployment, args: Namespace) -> None:
    """Stream the topic into the events table."""
    consumer = Consumer(site.loader(args.strict), f"{site.state_folder()}/consumer")
    _run_stream(consumer, site.topic(args.topic).read_stream(), args)


def backfill(site: Deployment, args: Namespace) -> None:
    """Load the archived topic_messages of a data folder into the events table as one batch."""
    messages = read_table(site.spark, args.data_dir, "topic_messages")
    site.loader(args.strict).load(messages, unique_label())


def merge_reorgs(site: Deployment, args: Namespace) -> None:
    """Apply the retractions among the topic_messages of a data folder to the Parquet events table."""
    merge_reorganizations(
        site.parquet_events(), read_table(site.spark, args.data_dir, "topic_messages")
    )


def import_events(site: Deployment, args: Namespace) -> None:
    """Fill the empty Parquet events table with the raw_events of a data folder, keeping their ids."""
    events = site.parquet_events()
    if not events.read().isEmpty():
        raise SystemExit("the events table is not empty; nothing was imported")
    events.replace(read_table(site.spark, args.data_dir, "raw_events"))


def compact(site: Deployment, args: Namespace) -> None:
    """Rewrite the small files of the Parquet events table as large ones. Stop the consumer first."""
    site.parquet_events().compact()


def publish_subscriptions(site: Deployment, args: Namespace) -> None:
    """Stream the matching logs of the subscription_frames that land in a data folder to the topic."""
    folder = f"{site.state_folder()}/subscriptions"
    log_filter = LogFilter(args.address, args.topics)
    producer = producers.SubscriptionProducer(
        site.spark, folder, site.topic(args.topic), log_filter
    )
    _run_stream(
        producer, stream_table(site.spark, args.data_dir, "subscription_frames"), args
    )


def publish_webhooks(site: Deployment, args: Namespace) -> None:
    """Stream the webhook_bodies that land in a data folder to the topic."""
    producer = producers.WebhookProducer(
        site.spark, f"{site.state_folder()}/webhooks", site.topic(args.topic)
    )
    _run_stream(
        producer, stream_table(site.spark, args.data_dir, "webhook_bodies"), args
    )


def republish(site: Deployment, args: Namespace) -> None:
    """Publish all stored events again, for a new consumer to replay."""
    producers.republish(site.events().read(), site.topic(args.topic), unique_label())


def redrive(site: Deployment, args: Namespace) -> None:
    """Publish the logs that were quarantined for coming in arrays or envelopes, one message each."""
    producers.redrive(site.quarantine().read(), site.topic(args.topic), unique_label())


def dataflow(site: Deployment, args: Namespace) -> None:
    """Run both feeds of a data folder through the topic into the events table, and decode that table."""
    frames = stream_table(site.spark, args.data_dir, "subscription_frames")
    bodies = stream_table(site.spark, args.data_dir, "webhook_bodies")
    loader = site.loader(args.strict)
    log_filter = LogFilter(args.address, args.topics)
    run_dataflow(
        frames, bodies, log_filter, site.topic(args.topic), loader, site.state_folder()
    )
    _write_or_show(
        decode_as_transfers(loader.events.read()).drop(
            "event_signature", "topics", "raw_data"
        ),
        args,
    )


def monitor(site: Deployment, args: Namespace) -> None:
    """Keep one of the live tables up with the topic."""
    job = _MONITORS[args.view](site.spark, f"{site.state_folder()}/{args.view}")
    _run_stream(job, site.topic(args.topic).read_stream(), args)


def alert(site: Deployment, args: Namespace) -> None:
    """Record the topic's transfers that touch a phishing wallet in the wallet_labels of a data folder."""
    phishers = get_labeled_addresses(
        read_table(site.spark, args.data_dir, "wallet_labels"), "phishing"
    )
    job = WalletAlerts(site.spark, f"{site.state_folder()}/alerts", phishers)
    _run_stream(job, site.topic(args.topic).read_stream(), args)


def match_feeds(site: Deployment, args: Namespace) -> None:
    """Compare the two feeds as they land in a data folder."""
    streams = (
        stream_table(site.spark, args.data_dir, name)
        for name in ("subscription_frames", "webhook_bodies")
    )
    _run_stream(
        FeedMatcher(site.spark, f"{site.state_folder()}/feed-match"),
        union_feeds(*streams),
        args,
    )


def publish_view(site: Deployment, args: Namespace) -> None:
    """Store the events table, the decoding functions and the transfers view over that table in the catalog."""
    if not catalog.is_lasting(site.spark):
        logger.warning(
            "the catalog ends with this process; set CATALOG_LOCATION or use a metastore to keep the view"
        )
    print(_publish_view(site, args.schema))


def sql(site: Deployment, args: Namespace) -> None:
    """Run a query on the catalog, or on the views events and transfers, with both decoding functions at hand."""
    if not catalog.is_lasting(site.spark):
        _publish_view(site, args.schema)
    events = site.events().read()
    events.createOrReplaceTempView("events")
    decode_as_transfers(events).createOrReplaceTempView("transfers")
    catalog.install_decoders(site.spark)
    _write_or_show(site.spark.sql(args.query), args)


def run(site: Deployment, args: Namespace) -> None:
    """Run one of the ready-made jobs on a data folder."""
    _write_or_show(discover_jobs()[args.job](site.spark, args.data_dir), args)


def _publish_view(site: Deployment, schema: str) -> str:
    events = site.events()
    events.register()
    return catalog.publish_transfers_view(site.spark, events.table_name, schema)


def _run_stream(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    job.start(stream, None if args.once else args.interval).awaitTermination()


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def build_parser() -> ArgumentParser:
    """The parser, with one subcommand per function above."""
    arguments = {
        "data_dir": {"help": "folder of input tables, each named <table>.parquet"},
        "job": {
            "choices": sorted(discover_jobs()),
            "metavar": "job",
            "help": "one of: %(choices)s",
        },
        "view": {"choices": list(_MONITORS)},
        "query": {"help": "Spark SQL"},
        "--topic": {
            "help": "name of the topic (default: KAFKA_TOPIC, else 'transaction')"
        },
        "--address": {
            "action": "append",
            "help": "keep logs of this contract; may be repeated",
        },
        "--topics": {
            "type": json.loads,
            "help": 'positional topic filter as JSON, like [["0x..", "0x.."], null]',
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on a refused message instead of quarantining it",
        },
        "--interval": {
            "default": DEFAULT_INTERVAL,
            "help": "time between batches (default: %(default)s)",
        },
        "--once": {
            "action": "store_true",
            "help": "stop when the present input is used up",
        },
        "--schema": {
            "default": catalog.STAGING_SCHEMA,
            "help": "schema of the view (default: %(default)s)",
        },
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing its first rows"
        },
    }
    parser = ArgumentParser(prog="chainlog", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def offer(command: Callable[[Deployment, Namespace], None], *names: str) -> None:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(command=command)
        for argument in names:
            subparser.add_argument(argument, **arguments[argument])

    filtering = ("--address", "--topics")
    streaming = ("--interval", "--once")
    offer(consume, "--topic", "--strict", *streaming)
    offer(backfill, "data_dir", "--strict")
    offer(merge_reorgs, "data_dir")
    offer(import_events, "data_dir")
    offer(compact)
    offer(publish_subscriptions, "data_dir", "--topic", *filtering, *streaming)
    offer(publish_webhooks, "data_dir", "--topic", *streaming)
    offer(republish, "--topic")
    offer(redrive, "--topic")
    offer(dataflow, "data_dir", "--topic", *filtering, "--strict", "--output")
    offer(monitor, "view", "--topic", *streaming)
    offer(alert, "data_dir", "--topic", *streaming)
    offer(match_feeds, "data_dir", *streaming)
    offer(publish_view, "--schema")
    offer(sql, "query", "--schema", "--output")
    offer(run, "job", "data_dir", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(
            Deployment(
                build_session(f"chainlog {args.command.__name__}", catalog_settings())
            ),
            args,
        )
    except (MissingSetting, catalog.NameTaken) as error:
        parser.error(str(error))
