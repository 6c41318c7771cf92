"""Helpers for building small test corpora. All texts, languages and labels are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti ing ly".split(),
    "de": "en er ch ei ie ge be ung sch keit au ü ä ö tz pf lich ver zu ß".split(),
    "fr": "é le en ou ai re on an que eau è ment tion oi eux elle ier ç tre pa".split(),
    "ru": "то на ст но ен ов ни ра во ко ро по пр ер ос ал го ли от ре".split(),
}

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Names the operators use for output or intermediate columns, plus one that requires quoting.
CLASHING_NAMES = (
    *"key rows slot score kept n_words group leaf path epoch shard_id secrets licences bucket hash bytes".split(),
    *"_light _entry _visit _winners _spelling _identity _other odd.name".split(),
)


def generate_words(seed, count, lang="en"):
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(seed, count=120, lang="en"):
    """Generate random words formatted as sentences and lines."""
    words = generate_words(seed, count, lang)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def generate_low_quality_text(seed, count=120):
    """Generate symbol-heavy, uppercase or repetitive text, depending on the seed."""
    words = generate_words(seed, count)
    symbol_text, uppercase_text = (
        " ".join(f"{word}###" for word in words),
        "!! ".join(words[:12] * 10).upper(),
    )
    return (symbol_text, uppercase_text, " ".join(words[:1] * count))[seed % 3]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "...",
    "x",
    "Ünï çödé   😀 İ",
    "a\0b",
    "w" * 300_000,
    generate_prose("long", 60_000),
]


def ascii_lower(text):
    """Lowercase only A-Z, treating null as an empty string."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text):
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_arrow_table(name, rows):
    """Build an Arrow corpus table from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(spark, name, rows):
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_documents_df(spark, texts):
    """Build a documents DataFrame using each text's index as its ID."""
    return table(spark, "documents", enumerate(texts))


def with_clashing_columns(df):
    """Add a column with the literal value ``mine`` for each name in ``CLASHING_NAMES``."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def assert_extra_columns_preserved(result, *overwritten_columns):
    """Assert that each clashing column appears once and that only ``overwritten_columns`` changed."""
    row = result.first()
    assert len(set(result.columns)) == len(result.columns)
    assert {name for name in CLASHING_NAMES if row[name] != "mine"} == set(
        overwritten_columns
    )


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
