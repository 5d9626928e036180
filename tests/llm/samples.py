"""Small test corpora. All words, names, addresses and numbers are synthetic."""

import random
import re
import string
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterline.schemas import make_schema
from tests.samples import make_df

DOCUMENT = make_schema(doc_id="long", text="string", lang="string", source="string")
ITEM = make_schema(item_id="long", text="string")
TURN = make_schema(conv_id="long", turn="long", role="string", text="string")

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row row_key key size copies repeat repeats kept words spans score bucket position count node a.b".split()
SYLLABLES = {
    "aa": "ka ri to mu se na ki ro ta mi".split(),
    "bb": "sch ung ein lich über ver keit ach st ä".split(),
    "cc": "да ни ко во ро ли за ты ще бу".split(),
}

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for i in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\n\v\f\r"),
    Doc(4, "one", None, None),
    Doc(5, "ONE"),
    Doc(6, "É é İ ß ΟΔΟΣ 🚕 a\u00a0b\u2003c\x00d\x1ce\x85"),
    Doc(7, "12 + 34 = 46 !!!"),
    Doc(8, generate_text("long", 60_000)),
    Doc(9, "x" * 200_000),
    Doc(10, generate_text("repeated", 40), "aa", ""),
    Doc(10, generate_text("repeated", 40), "aa", ""),
    Doc(11, generate_text("first under one id", 30)),
    Doc(11, generate_text("second under one id", 30)),
    Doc(None, generate_text("no id", 25), None, "books"),
    Doc(None, None, None, None),
    Doc(-(2**63), generate_text("repeated", 40)),
    Doc(2**63 - 1, "<S> </S> <s> </s> <|endoftext|>"),
]


def documents(spark: SparkSession, docs: list[Doc], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of ``docs`` with extra columns to test for column name collisions."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        make_df(spark, docs, DOCUMENT)
        .repartition(partitions)
        .select("*", *extra_columns)
    )


def collect_docs(df: DataFrame) -> Counter:
    """Collect a multiset of documents, asserting that the columns and extra values from ``documents`` are intact."""
    table = df.toArrow()
    assert table.column_names == [*DOCUMENT.names, *CONFLICTING_COLUMN_NAMES]
    assert all(
        set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMN_NAMES
    )
    return Counter(Doc(**row) for row in table.select(DOCUMENT.names).to_pylist())


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


def make_text_array(texts: list[str | None]) -> pa.ChunkedArray:
    return pa.chunked_array([texts[:1], texts[1:]], pa.string())
