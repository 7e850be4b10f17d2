"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. Every stage except the last returns a DataFrame of documents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ordermill.llm import line_dedup, mixing, packing, quality, settings, simhash
from ordermill.llm.queries import read_table
from ordermill.session import build_session
from ordermill.sources.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are quality outliers for their language and source."""
    return quality.filter_by_quality(docs, settings.QUALITY_POLICY)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines across documents and recompute ``n_chars`` if present."""
    cleaned = line_dedup.remove_common_lines(docs, settings.COMMON_LINE_RULE)
    if "n_chars" not in cleaned.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mixing.mix_sources(docs, settings.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, and assign each chunk a position in a sequence."""
    return packing.pack_documents(
        docs, settings.load_encoding(spark), settings.MAX_SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), instead_of=[docs])
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.source_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
