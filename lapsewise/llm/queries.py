"""Queries that run each operator with its production settings on a directory of tables.

The directory holds ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). Long results are reported as SHA-256
digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from lapsewise.llm.chunked_bpe import encode_documents
from lapsewise.llm.decontamination import compute_benchmark_overlap
from lapsewise.llm.language_model import score_documents
from lapsewise.llm.line_rules import clean_lines
from lapsewise.llm.near_duplicates import cluster_near_duplicates
from lapsewise.llm.personal_data import find_personal_data
from lapsewise.llm.quality_classifier import score_quality, train_classifier
from lapsewise.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    train_randomness_model,
)
from lapsewise.llm.token_counts import count_tokens
from lapsewise.llm.url_filter import (
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from lapsewise.sources.inputs import read_input

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LIMIT = 1024

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one of the corpus tables."""
    return read_input(spark, source, table, declared=False)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans, and count its email addresses, IP addresses, card numbers and phone numbers."""
    return _build_span_report(
        find_personal_data(read_table(spark, source, "documents")),
        "email",
        "ip",
        "card",
        "phone",
    )


def language_model_scores(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with the word-count and attention models, holding out 1/7 of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(
        read_table(spark, source, "documents"),
        held_out,
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality from text and site. Documents have no URL, so source and language act as host and path."""
    docs = read_table(spark, source, "documents")
    classifier = train_classifier(docs, read_table(spark, source, "labels"))
    return score_quality(docs, classifier, col("source"), col("lang"))


def line_quality(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document's quality after removing the lines that fail the line rules."""
    return clean_lines(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("line_faults").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document and decode it again."""
    docs = read_table(spark, source, "documents")
    encoded = encode_documents(
        docs, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), decode=True
    )
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document the lowest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URLs that match a rule are the tree model's training data."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    labelled = apply_rules(pages, URL_RULES).select(
        "url", (col("verdict") == "block").alias("blocked")
    )
    classified = classify_urls(pages, URL_RULES, train_url_model(labelled))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets, and count its credential assignments, access keys and hexadecimal keys."""
    docs = read_table(spark, source, "documents")
    return _build_span_report(
        find_secrets(docs, train_randomness_model(generate_training_samples(docs))),
        "assign",
        "access",
        "hex",
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, source, "documents"),
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and report a digest of the matching item ids."""
    overlap = compute_benchmark_overlap(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the space-joined ``token_ids`` and of ``decoded``."""
    return encoded.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2(
                array_join(col("token_ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def _build_span_report(scanned_docs: DataFrame, *base_kinds: str) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
