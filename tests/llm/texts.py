"""Synthetic test texts and helpers for building DataFrames from Python rows."""

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "one",
        "It's 3.14, isn't it?  Yes\t \r\n",
        "a\x00b\x1cc\x0bd",
    ),
    *("É é é  x  y\u0085", "😀😀 日本語 Привет мир", "<|endoftext|> </s>"),
]
TEXT_STRATEGY = st.text(" \n\t  \x1c'stré1.😀漢", max_size=30) | st.text(
    st.characters(max_codepoint=0x7FF), max_size=30
)


def table(spark, schema, rows):
    """Create a DataFrame from tuples using the DDL string ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark, texts):
    return table(spark, "doc_id long, text string", enumerate(texts))


def words_of(text):
    return [word.decode() for word in (text or "").encode().split()]


def prose(rng, num_words, vocab_size=400):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))
