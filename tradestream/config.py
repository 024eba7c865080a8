"""Setting up the whole system from a YAML file. ``config/market.yaml`` shows every setting."""

import os
import pkgutil
from collections.abc import Mapping
from typing import Any

import yaml
from pyspark.sql import SparkSession

from tradestream import schemas
from tradestream.analytics.sentiment import Lexicon, ModelScorer
from tradestream.functions import tone
from tradestream.models.pretrained import pretrained_scorer
from tradestream.sinks.alert_table import DatabaseAlertTable
from tradestream.sinks.bar_table import DatabaseBarTable
from tradestream.sinks.database import Database, DatabaseTable
from tradestream.sinks.stores import Stores
from tradestream.sources.basket import read_basket
from tradestream.sources.kafka import KafkaTopic
from tradestream.sources.lexicon import read_lexicon
from tradestream.sources.streams import FileSource
from tradestream.storage import SharedPath
from tradestream.streaming.system import MarketSystem

_SCORING_RULES = {
    "plain": tone.PLAIN_SUM,
    "core": tone.CORE_RULES,
    "full": tone.FULL_RULES,
}


def load_system(spark: SparkSession, path: str) -> MarketSystem:
    """Build a `MarketSystem` from the config file at ``path``. Unknown settings raise an error."""
    return _build_system(spark, **yaml.safe_load(SharedPath(spark, path).read_text()))


def _build_system(
    spark: SparkSession,
    *,
    root: str,
    sentiment: Mapping[str, Any],
    frames: str | None = None,
    polls: str | None = None,
    basket: str | None = None,
    notifier: str | None = None,
    starting: str | int = "earliest",
    real_time: bool = False,
    kafka: Mapping[str, Any] | None = None,
    database: Mapping[str, Any] | None = None,
) -> MarketSystem:
    stores = Stores(root)
    if kafka:
        _configure_kafka(stores, **kafka)
    if database:
        _configure_database(stores, **database)
    return MarketSystem(
        spark,
        stores,
        _build_scorer(spark, sentiment),
        frames=FileSource(frames, schemas.FRAMES) if frames else None,
        polls=FileSource(polls, schemas.POLLS) if polls else None,
        basket=read_basket(spark, basket) if basket else None,
        notifier=pkgutil.resolve_name(notifier) if notifier else None,
        starting=starting,
        real_time=real_time,
    )


def _build_scorer(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Lexicon | ModelScorer:
    return (pretrained_scorer if "model" in settings else _build_lexicon_scorer)(
        spark, **settings
    )


def _build_lexicon_scorer(
    spark: SparkSession, *, lexicon: str, rules: str = "full"
) -> Lexicon:
    return Lexicon(read_lexicon(spark, lexicon), _SCORING_RULES[rules])


def _configure_kafka(
    stores: Stores,
    *,
    servers: str,
    trades: str,
    news: str,
    options: Mapping[str, str] | None = None,
) -> None:
    stores.trade_topic = KafkaTopic(servers, trades, _expand_env_vars(options))
    stores.news_topic = KafkaTopic(servers, news, _expand_env_vars(options))


def _configure_database(
    stores: Stores,
    *,
    url: str,
    bars: str,
    sentiment: str,
    alerts: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    database = Database(url, _expand_env_vars(properties))
    stores.bars = DatabaseBarTable(database, bars)
    stores.alerts = DatabaseAlertTable(database, alerts)
    stores.sentiment = DatabaseTable(
        database,
        sentiment,
        schemas.SCORED_MESSAGES,
        schemas.POSITION.names,
        replace=False,
    )


def _expand_env_vars(options: Mapping[str, str] | None) -> dict[str, str]:
    """Expand ``${NAME}`` environment variables so that secrets stay out of the config file."""
    return {
        name: os.path.expandvars(str(value)) for name, value in (options or {}).items()
    }
