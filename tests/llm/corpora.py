"""Small corpora for tests. All texts, including the low-quality ones, are synthetic."""

import random
from collections import Counter
from typing import NamedTuple

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "document row_id row_digest size count copies kept n_words fingerprint keeper dropped line "
    "origin lot draw target rate kind limits counts stretches result shard length offset a.b"
).split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def random_text(seed, n_words, letters=(3, 7), words_per_line=12):
    """Generate text from random words, so that different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(*letters)))
        for _ in range(n_words)
    ]
    starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) for start in starts
    )


def make_edge_case_documents():
    """Build typical documents plus edge cases such as duplicates, nulls and extreme IDs."""
    passage = random_text("passage", 60)
    boilerplate = "Subscribe to our newsletter for all the latest news"
    texts = [
        *(random_text(seed, 60 + 7 * seed) for seed in range(24)),
        *(
            f"{random_text(f'a{n}', 30 + n)} {passage} {random_text(f'b{n}', 45 - n)}"
            for n in range(6)
        ),
        *(
            f"{boilerplate}\n{random_text(f'c{n}', 70)}\n \t{boilerplate.upper()}\r"
            for n in range(6)
        ),
        *[random_text("copy", 90)] * 3,
        random_text("copy", 90).replace(" ", "\t ").upper(),
        f"{passage}\n{passage}",
        random_text("long", 30_000) + "\n" + passage,
        "ha " * 700,
        "tick tock " * 90,
        "x" * 5000,
        "\0" * 300 + "é中😀  \x1c\x85 <|endoftext|> It's. Ǆ J̌, é.",
        *(None, None, "", " \t\n\r\x0b\x0c", "\n\n", "one", "Two words"),
    ]
    sources = ["web", "books", "news", None]
    documents = [
        Document(doc_id, text, None if doc_id % 9 == 0 else "en", sources[doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    return [
        *documents,
        *[Document(100, random_text("repeated row", 80))] * 4,
        Document(101, random_text("one id", 80)),
        Document(101, random_text("two texts", 80)),
        Document(None, f"{boilerplate}\n{random_text('no id', 80)}"),
        Document(None, None, None, None),
        Document(-(2**63), random_text("lowest", 55)),
        Document(2**63 - 1, random_text("highest", 55)),
    ]


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a Counter for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
