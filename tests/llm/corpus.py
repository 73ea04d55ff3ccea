"""Helpers for building small test corpora. All words, insults and junk text are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "ke",
    "li",
    "mo",
    "nu",
    "pa",
    "re",
    "si",
    "to",
    "vé",
]
VOCABULARY = [
    first + second + suffix
    for first in _SYLLABLES
    for second in _SYLLABLES
    for suffix in ("", "n", "ra")
]


def make_df(spark, schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def labels(spark, values) -> DataFrame:
    return make_df(spark, "doc_id long, label int", enumerate(values))


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect the columns sorted by `key`, as tuples or, for a single column, as scalars."""
    rows = df.select(key, *columns).toArrow().sort_by(key).drop_columns(key).to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def prose(seed, words: int = 80) -> str:
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(6, 14))
        sentences.append(
            " ".join(rng.choices(VOCABULARY, k=length)).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        words -= length
    return "".join(sentences).strip()


def junk(seed: int, words: int = 80) -> str:
    """Generate low-quality text: all caps, a navigation menu, symbol noise or repeated words, depending on the seed."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        "{} |".format,
        "{}$$$".format,
        lambda word: " ".join([word] * 4),
    ]
    return "\n".join(
        " ".join(map(corruptions[seed % 4], line.split()))
        for line in prose(seed, words).split("\n")
    )


def make_labelled_texts(count: int, first_seed: int = 0) -> tuple[list[str], list[int]]:
    """Generate texts of varying length and their quality labels. Every fifth text is junk."""
    seeds = range(first_seed, first_seed + count)
    quality_labels = [int(seed % 5 > 0) for seed in seeds]
    return [
        (prose if seed % 5 else junk)(seed, 60 + seed % 7 * 30) for seed in seeds
    ], quality_labels


def reference_margin(model, features) -> float:
    """Compute a boosted-tree margin by traversing each tree to its leaf."""
    margin = model.base
    for node in model.trees:
        while not isinstance(node, float):
            node = (
                node.below if features[node.feature] <= node.threshold else node.above
            )
        margin += node
    return margin
