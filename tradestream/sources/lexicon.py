"""Lexicons for sentiment scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream import schemas
from tradestream.sources.streams import FileSource


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon from a Parquet table or a ``.tsv`` or ``.txt`` file.

    Text files have one tab-separated term and valence per line, the usual format for published
    lexicons. Extra fields and lines without a numeric valence are ignored. Duplicate terms are
    assigned their mean valence.
    """
    if not path.endswith((".tsv", ".txt")):
        return FileSource(path, schemas.LEXICON).read(spark)
    fields = F.split("value", "\t")
    return (
        spark.read.text(path)
        .groupBy(F.lower(fields[0]).alias("term"), F.lit("valence").alias("kind"))
        .agg(F.avg(F.get(fields, 1).try_cast("double")).alias("valence"))
        .dropna()
    )
