"""Queries that run each operator with its production settings on the tables in a folder.

The tables are ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. The results are
audit reports: text and token outputs are summarised as sizes and checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from ordermill.llm import (
    lm_scoring,
    maxscore,
    mixing,
    packing,
    quality,
    settings,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_store,
)
from ordermill.llm.line_dedup import LineIndex
from ordermill.sources.folders import ScratchFolder, subfolder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the corpus table ``name``."""
    return spark.read.parquet(subfolder(folder, f"{name}.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each query vector's five nearest neighbours by inner product, excluding itself."""
    vectors = maxscore.quantise_embeddings(read_table(spark, folder, "embeddings"))
    query_vectors = vectors.filter(col("id") % settings.QUERY_EVERY == 0)
    hits = maxscore.top_k_search(
        query_vectors, vectors, settings.NEIGHBOURS, skip_own_id=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and whether it passes the rules for its language and source."""
    assessed = quality.assess_quality(
        read_table(spark, folder, "documents"), settings.QUALITY_POLICY
    )
    count_cols = [name for name in quality.COUNT_COLUMNS if name != "n_lines"]
    failed_rules = array_join("failed_rules", ", ").alias("failed_rules")
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic; lower is closer."""
    labels = read_table(spark, folder, "labels")
    targets = labels.filter((col("quality") == 1) & (col("toxic") == 0))
    return lm_scoring.cross_entropy_difference(
        read_table(spark, folder, "documents"), targets
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        settings.SHINGLE_WORDS,
        settings.MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 200 bytes."""
    documents = read_table(spark, folder, "documents")
    return suffix_dedup.remove_repeated_bytes(
        documents, settings.MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for deduplicating lines shared by at least five documents."""
    documents = read_table(spark, folder, "documents")
    report = LineIndex.temporary(documents, settings.COMMON_LINE_RULE).report(documents)
    digest = sha2(coalesce("text", lit("")), 256)
    return report.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"), settings.MIX_CONFIG)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def stored_tokens(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and return an audit report.

    Without ``output_dir``, the store is temporary and is deleted when the application exits.
    """
    documents = read_table(spark, folder, "documents")
    encoding = settings.load_encoding(spark)
    if output_dir:
        return token_store.write_token_store(documents, output_dir, encoding).audit()
    scratch = ScratchFolder(spark, "tokens")
    store = token_store.write_token_store(documents, scratch.path, encoding)
    scratch.remove_at_exit()
    return store.audit()


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of each document piece in sequences of at most 4,096 tokens."""
    documents = read_table(spark, folder, "documents")
    encoding = settings.load_encoding(spark)
    return packing.pack_documents(
        documents, encoding, settings.MAX_SEQUENCE_TOKENS
    ).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing duplicate passages of at least 35 words."""
    documents = read_table(spark, folder, "documents")
    return substring_dedup.remove_repeated_passages(
        documents, settings.MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def _total_length(spans_col: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
