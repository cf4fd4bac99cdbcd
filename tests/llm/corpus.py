"""Small synthetic corpora and DataFrame helpers for the tests."""

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "sk rø fj ald berg øy vik strand holm ås gaard nes".split(),
    "south": "la mi ño ción ra que do ez ga ía bo ue".split(),
    "east": "ко ва ли щи на ров ский да же мо ут ель".split(),
}

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    *(
        "id_order",
        "text_hash",
        "row",
        "start",
        "end",
        "shard",
        "anchor",
        "content",
        "spans",
    ),
    *(
        "count",
        "weight",
        "level_0",
        "tokens",
        "fingerprint",
        "first",
        "_rank",
        "position",
    ),
    *("length", "number", "draw", "a.b", "odd `name`"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no break and wide spaces\x1c stay\x00 inside ÀB words",
    "  日本語のテキスト 🙂🙂 é́  \n\n",
    "1234 5678 !!!",
]


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    lexicon_rng = random.Random(language)
    lexicon = [
        "".join(lexicon_rng.choices(SYLLABLES[language], k=1 + i % 4))
        for i in range(1500)
    ]
    cum_weights = list(accumulate(1 / (rank + 3) for rank in range(len(lexicon))))
    rng = random.Random(seed)
    words = rng.choices(lexicon, cum_weights=cum_weights, k=n_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def generate_docs_with_duplicates(seed: int, n_docs: int = 60) -> list[tuple]:
    """Generate (doc_id, text) rows with exact and near duplicates, shared passages, periodic text and edge cases."""
    rng = random.Random(seed)
    shared_passages = [
        generate_text(seed + 1000 + n, n) for n in (12, 19, 20, 21, 30, 70)
    ]
    texts = []
    for i in range(n_docs):
        parts = [generate_text(seed + 10 * i + j, rng.randrange(40)) for j in range(3)]
        texts.append(
            " ".join(
                [
                    parts[0],
                    rng.choice(shared_passages),
                    parts[1],
                    shared_passages[-2],
                    parts[2],
                ]
            )
        )
    for text in texts[:10]:
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        texts += [text, " ".join(words), text.replace(" ", "\t ")]
    texts += ["ha " * n for n in (19, 20, 21, 400)] + [
        "z" * 99,
        "y" * 100,
        "x" * 101,
        "é" * 300,
    ]
    texts += [shared_passages[-1] * 3, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    doc_ids = rng.sample(range(-50, 10_000), len(texts))
    return list(zip(doc_ids, texts))


def table(
    spark: SparkSession, rows, ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the rows and a DDL schema."""
    column_names = [field.split()[0] for field in ddl.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    return spark.createDataFrame(pa.table(columns), ddl).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES]
    )


def assert_clashing_columns_unchanged(rows) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
