"""From raw documents to training tokens: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is
materialized as Parquet in the shared directory, so no stage is recomputed when executors are lost. All stages but the
last preserve the input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from lapsewise.llm.chunked_bpe import encode_documents
from lapsewise.llm.decontamination import drop_contaminated
from lapsewise.llm.frames import materialize
from lapsewise.llm.near_duplicates import drop_near_duplicates
from lapsewise.llm.personal_data import redact_personal_data
from lapsewise.llm.quality_classifier import drop_low_quality, train_classifier
from lapsewise.llm.queries import (
    WORD_TOKENIZER,
    read_table,
    tokenizer_file,
    with_token_digests,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely low quality or toxic, and those with null or blank text.

    A null source or language is treated as a separate site. Duplicate rows are either all kept or all dropped.
    """
    classifier = train_classifier(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, classifier, col("source"), col("lang"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest id. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their text copied from the benchmark. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept; null text is left unchanged."""
    return redact_personal_data(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and digests of the ids and decoded text. Null text is encoded as empty."""
    return with_token_digests(
        encode_documents(docs, tokenizer_file(WORD_TOKENIZER), decode=True)
    ).drop("decoded")


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
