"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po la ku no ti".split(),
    "bb": "sch ung ver eit ach ber zug öst ein lich pf gen".split(),
    "cc": "ка ло ми ту не са ри по".split(),
}

# Input column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "document sort_id text_hash fingerprint node parent root leader bucket line lines number "
    "position dropped rank hand count size keys shard slot length piece score spans label "
    "found value c s n has_digit payload content original kept overlap"
).split() + ["with.dot", "with`tick"]


def generate_text(seed, num_words, language="aa"):
    """Generate words of two to four syllables, deterministically for a given seed."""
    rng = random.Random(f"{language}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text, seed, num_changes):
    """Return the text with ``num_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_df(spark, rows, schema="doc_id BIGINT, text STRING", partitions=3):
    """Create a DataFrame from ``rows`` with at most ``partitions`` partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(partitions)


def make_corpus(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts))


def with_clashing_columns(df):
    """Add a constant string column for each name in ``CLASHING_COLUMNS``."""
    return df.select("*", *(F.lit("theirs").alias(name) for name in CLASHING_COLUMNS))


def untouched(row, *replaced):
    """Return whether all clashing columns except those in ``replaced`` are unchanged."""
    return all(
        row[name] == "theirs" for name in CLASHING_COLUMNS if name not in replaced
    )


def min_node_by_component(nodes, edges):
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
