"""Corpus pipeline that turns raw documents into a packed training sequence layout.

Each stage takes (spark, docs, sf_dir) but depends only on ``docs``. All stages except the last
return exactly ``DOCUMENT_COLUMNS``. Nulls, ties and duplicate rows are handled as documented by
the operators in ``orderfeed.llm``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderfeed.llm.exact_dedup import drop_exact_duplicates
from orderfeed.llm.jaccard_join import drop_near_duplicates
from orderfeed.llm.language_id import train_language_identifier
from orderfeed.llm.mixing import mix
from orderfeed.llm.plans import MIX_CONFIG, packed_layout, read_table
from orderfeed.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and filter out unknown languages.

    Texts that are null or contain no letters are also dropped. Unlabelled documents may be kept.
    """
    predictions = train_language_identifier(docs).identify(
        docs.select(*DOCUMENT_COLUMNS)
    )
    return predictions.filter(~col("rejected")).select(*DOCUMENT_COLUMNS)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% shingle Jaccard similarity)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document keeps its id and appears 0-3 times."""
    return mix(docs.select(*DOCUMENT_COLUMNS), MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence and offset. Every copy of a document is packed."""
    return packed_layout(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
