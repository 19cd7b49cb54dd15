"""LLM data operators with their default settings, run on a directory of Parquet tables.

================= ===========================================================
``documents``     ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``pages``         ``page_id``, ``url``, ``html``
``conversations`` ``conv_id``, ``turn``, ``role``, ``text``
================= ===========================================================
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower

from orderfeed.llm.columns import text_or_empty, word_count
from orderfeed.llm.exact_dedup import mark_exact_duplicates
from orderfeed.llm.jaccard_join import cluster_near_duplicates
from orderfeed.llm.language_id import train_language_identifier
from orderfeed.llm.line_dedup import drop_duplicate_lines
from orderfeed.llm.mixing import Recipe, allocate_copies
from orderfeed.llm.packing import Capacity, pack
from orderfeed.llm.sharding import assign_shards
from orderfeed.llm.tokens import tokenize_documents
from orderfeed.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from orderfeed.scratch import materialize
from orderfeed.sources.extracts import extract_path

MIX_CONFIG = Recipe(weights=(5, 2, 1), budget=1.0, max_repeats=3)
SEQUENCE_CAPACITY = Capacity(tokens=2048)
NUM_SHARDS = 16
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(extract_path(data_dir, table_name))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count at 80% shingle overlap."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is ``held_out`` from training as a test set."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents")
    identifier = train_language_identifier(docs.filter(~is_held_out))
    texts = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return identifier.identify(texts).drop("text")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to the terms in its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def packed_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = tokenize_documents(docs, SEQUENCE_CAPACITY.tokens)
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into as few 2048-token sequences as possible."""
    return packed_layout(read_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document under ``MIX_CONFIG``, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select(
        "doc_id", "source", word_count(text_or_empty()).alias("size")
    )
    allocated = allocate_copies(
        materialize(doc_sizes, "sized"), MIX_CONFIG, col("size")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of three or more lines, keeping the first occurrence."""
    cleaned = drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.drop("removed_spans")


# Assumes that document ids are unique.
DEDUPLICATED_TEXTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''
), passages AS (
    SELECT doc_id, number, max(number) OVER three AS last, list(content) OVER three AS passage
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, last)) AS number, true AS goes
    FROM (
        FROM passages WHERE len(passage) = 3
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1
    )
), cleaned AS (
    SELECT doc_id, count(goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rest AS text, CAST(coalesce(removed, 0) AS INTEGER) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of roughly equal byte size, co-locating identical texts.

    ``law`` names the guarantee provided. Bin packing makes no guarantee about where a document
    would move if a shard were added, so ``grown_shard`` is null.
    """
    manifest = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    guarantee = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        guarantee,
        "shard",
        "slot",
        grown_shard,
        "tokens",
    )
