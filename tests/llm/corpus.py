"""Small synthetic corpora for the tests."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "  outer  and   inner  spaces ",
    "line\n\nline\r\nline\n",
    "Ünïcödé ΟΔΟΣ 漢字 \U0001f680 é ́   \x1c\x85 ▁ \x00 �",
    "it's <|endoftext|> 12,345.6 don't",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row version fingerprint signature copies kept n_words measures readings chunk is_target "
    "key ids spans length start offset block part rank score vector cell n_links"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    syllables = "ta ri mo ken sul va de lo ni pre".split()
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way")))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to `texts` and `EDGE_CASE_TEXTS`, then add a duplicate row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a text without an id")]


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    """Run `sql` in DuckDB over the documents in `data_dir` and return rows ordered by `doc_id`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).order("doc_id").to_arrow_table().to_pylist()


def reference_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the minimum id in its connected component."""
    neighbors = {node: set() for node in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in ids}
