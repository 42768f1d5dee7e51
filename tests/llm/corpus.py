"""Synthetic corpora and shared helpers for the LLM tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = """
    anchor block component component_id copy count cutoff data draw entry_key fingerprint host id
    identity kept key lang_pred n_tokens place rank rate rejected repeat row row_count salt score
    shard signatures size spans start token_ids weight words wrapper
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "A",
    "Two Words",
    "12345 ... !!!",
    "nul\x00inside and a hard break\x1c\x85",
    "Émile İstanbul ǅ straße 😀😀 漢字かな ﻿�",
    "<s> <|endoftext|> <0x41> ▁",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text that mixes random-syllable words with English stopwords."""
    syllables = "th er on an re he in ed nd ha at en es é ñ st ou ing".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "The"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 5))) + rng.choice(
            ["", "", "", "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with generated ones."""
    words = text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples.

    The result has three partitions and includes the conflicting columns.
    """
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    table = pa.Table.from_struct_array(
        pa.array(padded_rows, pa.struct(DOCUMENT_SCHEMA))
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
