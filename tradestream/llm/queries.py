"""Predefined corpus jobs. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.llm import tokenization
from tradestream.llm.decontamination import flag_leaks
from tradestream.llm.near_duplicates import SimilarityRule, group_near_duplicates
from tradestream.llm.neighbours import nearest_neighbours
from tradestream.llm.pseudonyms import pseudonymise
from tradestream.llm.quality import fit_quality, score_quality
from tradestream.llm.repeated_passages import remove_repeats
from tradestream.llm.resources import (
    read_corpus_table,
    get_pseudonym_key,
    load_tokenizer,
)
from tradestream.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tradestream.llm.toxicity import fit_severity, score_severity
from tradestream.llm.url_templates import (
    ALLOW,
    BLOCK,
    UrlRule,
    match_longest_rule,
    classify_urls,
)

URL_RULES = (
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and report the kinds of PII replaced."""
    pseudonymised_df = pseudonymise(
        _read_texts(spark, data_dir), get_pseudonym_key(spark)
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page using `URL_RULES`, falling back to its URL template.

    Pages matched by a rule serve as labels, so the templates generalise the rules to similar
    paths that no rule covers.
    """
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_blocked = match_longest_rule(F.col("url"), URL_RULES)["verdict"] == BLOCK
    return classify_urls(
        pages_df, pages_df.withColumn("bad", is_blocked), URL_RULES
    ).drop("url")


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, token count, and whether decoding restores its text."""
    return tokenization.encode(
        _read_texts(spark, data_dir), load_tokenizer(spark, model_path)
    ).drop("text")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400 bytes or more and return per-document counts and a digest of the rest.

    ``repeated`` flags documents that contain such a repeat or share more than 50 consecutive
    words with another document. Shared passages under 400 bytes are flagged but not removed.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(_read_texts(spark, data_dir), length=400, words=51).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "repeated",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain verbatim or paraphrased benchmark items, and list the items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return flag_leaks(_read_texts(spark, data_dir), benchmark_df).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(
        docs_df,
        read_corpus_table(spark, data_dir, "labels").filter(~is_held_out),
        "quality",
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = score_quality(docs_df, model)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% word-bigram similarity and flag which to keep."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityRule(shingle_words=2)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter(F.col("vec_id") % 20 == 0), embeddings_df, k=20
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity, severity grade and rejection flag."""
    docs_df = _read_texts(spark, data_dir)
    model = fit_severity(docs_df, read_corpus_table(spark, data_dir, "labels"), "toxic")
    return score_severity(docs_df, model).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials found in each document as ``kind:start:end``.

    Matches of known patterns are also counted and hashed, so runs can be compared regardless of
    the entropy settings. Their spans cover the whole match: an assignment starts at its keyword.
    """
    secrets = F.col("secrets")
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(secrets, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_texts(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
