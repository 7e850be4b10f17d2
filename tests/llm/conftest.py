import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ordermill.llm import settings
from ordermill.llm.tokens import get_tokenizer_path
from tests.llm.corpora import CLASHING_COLUMNS, SCHEMA, make_edge_case_documents


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory that builds a multi-partition DataFrame of documents."""

    def build_corpus(documents):
        table = pa.Table.from_pylist(
            [document._asdict() for document in documents], SCHEMA
        )
        return spark.createDataFrame(table).coalesce(3)

    return build_corpus


@pytest.fixture(scope="session")
def awkward(corpus):
    """Return edge-case documents with extra columns that collide with operator column names."""
    extra_columns = [lit(name).alias(name) for name in CLASHING_COLUMNS]
    return corpus(make_edge_case_documents()).select("*", *extra_columns)


@pytest.fixture(scope="session")
def encoding(spark):
    return settings.load_encoding(spark)


@pytest.fixture(scope="session")
def token_ids():
    """Return a reference encoder that tokenizes a whole text directly and appends the end token."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(settings.TOKENIZER))

    def encode(text):
        return [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            settings.END_ID,
        ]

    return encode
