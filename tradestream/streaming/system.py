"""Entry point for the end-to-end pipeline, from the provider's feeds to notifications."""

import time
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradestream.analytics.anomalies import AnomalyRule
from tradestream.analytics.market import store_summary
from tradestream.analytics.sentiment import Lexicon, ModelScorer
from tradestream.functions.clock import SECOND
from tradestream.sinks.notifications import Notifier
from tradestream.sinks.stores import Stores
from tradestream.sources.streams import Source, StartingPosition
from tradestream.streaming.alerting import (
    CHECK_PERIOD,
    POLL_PERIOD,
    check_anomalies,
    notify_new_alerts,
)
from tradestream.streaming.correlate import news_alert_job
from tradestream.streaming.ingest import news_ingest_job, trade_ingest_job
from tradestream.streaming.jobs import BATCH_PERIOD, Job, Running, periodically
from tradestream.streaming.news import sentiment_job
from tradestream.streaming.prices import bar_job

STAGES = (
    "trade-ingest",
    "news-ingest",
    "bars",
    "sentiment",
    "news-alerts",
    "anomaly-check",
    "alert-poll",
)


@dataclass
class MarketSystem:
    """Run the ingest, bar, sentiment, alert and notification stages, each with its own checkpoint.

    Omit ``frames`` or ``polls`` if an external producer writes to that topic. ``starting`` is the
    consumers' starting position when there is no checkpoint. Anomalies are checked as of the latest
    bar, which suits recorded data, or as of the current time if ``real_time`` is set.

    ``stages`` can be split across applications, provided the two that write alerts, news-alerts
    and anomaly-check, run in the same one.
    """

    spark: SparkSession
    stores: Stores
    scorer: Lexicon | ModelScorer
    frames: Source | None = None
    polls: Source | None = None
    basket: DataFrame | None = None
    notifier: Notifier | None = None
    starting: StartingPosition = "earliest"
    real_time: bool = False
    rule: AnomalyRule = AnomalyRule()
    batch_period: int = BATCH_PERIOD
    check_period: int = CHECK_PERIOD
    poll_period: int = POLL_PERIOD
    stages: Collection[str] = STAGES

    def __post_init__(self) -> None:
        if unknown := set(self.stages) - set(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")

    def run_once(self) -> None:
        """Process the currently available feed data through every stage. Reruns are idempotent."""
        producers, consumers = self._take_positions()
        producers.drain()
        consumers.drain()
        self._check()
        self._poll()

    @contextmanager
    def live(self) -> Iterator[Running]:
        """Run the stages within the context, yielding the producer and consumer queries.

        On normal exit, a final anomaly check and alert poll cover data received since the last run.
        """
        periodic_stages = {
            "anomaly-check": (self.check_period, self._check),
            "alert-poll": (self.poll_period, self._poll),
        }
        producers, consumers = self._take_positions()
        with (producers + consumers).start(
            self.batch_period
        ) as streams, ExitStack() as stack:
            for stage, (period, action) in periodic_stages.items():
                if stage in self.stages:
                    checkpoint = self.stores.checkpoint(stage)
                    stack.enter_context(
                        periodically(self.spark, stage, period, action, checkpoint)
                    )
            yield streams
        self._check()
        self._poll()

    def summary(self) -> DataFrame:
        """Summarize the stored bars, sentiment and alerts per ticker."""
        tables = self.stores.bars, self.stores.sentiment, self.stores.alerts
        return store_summary(*(table.read(self.spark) for table in tables))

    def _take_positions(self) -> tuple[Job, Job]:
        """Initialize all readers' starting offsets and return the producer and consumer jobs.

        A consumer that resolved "latest" after the producers ran would skip their messages.
        """
        self._poll()
        producers = self._producers()
        consumers = self._consumers()
        if producers.flows and self.starting == "latest":
            consumers.drain()
        return producers, consumers

    def _check(self) -> None:
        if "anomaly-check" not in self.stages:
            return
        table = self.stores.bars
        as_of = (
            int(time.time() * SECOND)
            if self.real_time
            else table.newest_start(self.spark)
        )
        with table.snapshot(self.spark, as_of - self.rule.lookback) as bars_df:
            check_anomalies(
                bars_df, self.stores.alerts, self.stores.alerted_bars, as_of, self.rule
            )

    def _poll(self) -> None:
        if "alert-poll" not in self.stages:
            return
        cursor = self.stores.cursor("notifier")
        notify_new_alerts(self.spark, self.stores.alerts, cursor, self.notifier)

    def _producers(self) -> Job:
        return self._chosen(
            {"trade-ingest": self._trade_ingest, "news-ingest": self._news_ingest}
        )

    def _consumers(self) -> Job:
        return self._chosen(
            {
                "bars": self._bars,
                "sentiment": self._sentiment,
                "news-alerts": self._news_alerts,
            }
        )

    def _chosen(self, builders: Mapping[str, Callable[[str], Job]]) -> Job:
        enabled = [stage for stage in builders if stage in self.stages]
        return sum(
            (builders[stage](self.stores.checkpoint(stage)) for stage in enabled), Job()
        )

    def _trade_ingest(self, checkpoint: str) -> Job:
        if not self.frames:
            return Job()
        return trade_ingest_job(
            self.spark,
            self.frames,
            self.stores.trade_topic,
            checkpoint,
            quarantine=self.stores.rejected_frames,
            report=self.stores.trades_sent,
            basket=self.basket,
        )

    def _news_ingest(self, checkpoint: str) -> Job:
        if not self.polls:
            return Job()
        return news_ingest_job(
            self.spark,
            self.polls,
            self.stores.news_topic,
            checkpoint,
            failures=self.stores.failed_polls,
            report=self.stores.headlines_sent,
            basket=self.basket,
        )

    def _bars(self, checkpoint: str) -> Job:
        return bar_job(
            self.spark,
            self.stores.trade_topic,
            self.stores.bars,
            checkpoint,
            quarantine=self.stores.rejected_trades,
            starting=self.starting,
        )

    def _sentiment(self, checkpoint: str) -> Job:
        return sentiment_job(
            self.spark,
            self.stores.news_topic,
            self.stores.sentiment,
            checkpoint,
            scorer=self.scorer,
            starting=self.starting,
        )

    def _news_alerts(self, checkpoint: str) -> Job:
        return news_alert_job(
            self.spark,
            self.stores.trade_topic,
            self.stores.news_topic,
            self.stores.alerts,
            checkpoint,
            starting=self.starting,
        )
