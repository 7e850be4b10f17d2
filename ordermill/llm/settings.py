"""Production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import SparkSession

from ordermill.llm.line_dedup import LineRule
from ordermill.llm.mixing import MixConfig, cyclic_weights
from ordermill.llm.quality import QualityPolicy
from ordermill.llm.tokens import Encoding, get_tokenizer_path

# k-NN search: vectors whose ID is a multiple of QUERY_EVERY are the queries, with k = NEIGHBOURS.
QUERY_EVERY, NEIGHBOURS = 50, 5

QUALITY_POLICY = QualityPolicy()
COMMON_LINE_RULE = LineRule(min_chars=40, min_documents=5)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_BYTES = 200
MIN_REPEAT_WORDS = 35
MIX_CONFIG = MixConfig(cyclic_weights([3, 1, 2]), total_share=1.5, max_copies=2)

TOKENIZER, END_ID = "word_bpe_49k.json", 1
MAX_SEQUENCE_TOKENS = 4096


def load_encoding(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoding:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``TOKENIZER_DIR``."""
    return Encoding.load(spark, get_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID)
