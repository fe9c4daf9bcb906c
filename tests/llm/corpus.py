"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
SYLLABLES = {
    "aa": "ka to mi ra su ne ko ta".split(),
    "bb": "sch ung ber lich ent ge keit ver".split(),
    "cc": "ов ка ни ра ст по ли ем".split(),
}


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "ÀÉ Ünï İ ß no\u00a0break em\u2003space \x1c \x85 end\u00a0 \u3000\n",
    "漢字かな 😀😀 e\u0301 \x00 nul",
    "a b c a b c\na b c\n\n \n \na b c\r\na b c",
    "#1 *two* $3 100% a&b | <i>",
    "it's   they'll\n\n\nwe've  <|endoftext|>  x<|endoftext|><|endoftext|>\n <|endoftext",
    "12345 --- 6.78",
    "x" * 20_000,
    " " * 5_000 + "y",
    generate_text("long", 40_000),
]
# One row per edge-case text, followed by a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, "aa", f"host{doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(100, generate_text(100, 80), None, None)] * 2,
    (100, generate_text(101, 80), "aa", "host0"),
    (None, generate_text(102, 80), "aa", "host1"),
]


def document_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_COLUMNS, row)) for row in rows], pa.schema(DOCUMENT_COLUMNS)
    )


def documents(spark, rows):
    return spark.createDataFrame(document_table(rows))


def with_conflicting_columns(df, *names: str):
    """Add constant columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: lit("theirs") for name in (*names, "odd. `name")})


def assert_columns_unchanged(df, *names: str) -> None:
    table = df.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    for name in (*names, "odd. `name"):
        assert table[name].unique().to_pylist() == ["theirs"]


def write_table(output_dir, name: str, table: pa.Table) -> str:
    pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def read_sample_rows(
    test_data, name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(test_data / scale / f"{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_duckdb_query(query: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).fetchall()


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
