"""Helpers for building and inspecting small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import create_map, lit

from wardloom.operators.small import create_local_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Names that the operators use for intermediate or output columns.
_CLASHING_NAMES = """
    row identity order place key salt salts content label weight size kept score spans start end bytes removed
    fingerprint first lot tie stretch position positions origin weights token_ids lang_pred n_words a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "naïve\xa0café 😀 \x1c\x85 İß",
    "one two",
    "A\n\nA\n \n \nA",
]


def generate_text(seed: object, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL string."""
    return create_local_dataframe(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        dict.fromkeys(_CLASHING_NAMES, create_map(lit("extra"), lit(1)))
    )


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def read_column_by_id(corpus_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{corpus_dir}/{table}.parquet")
    return dict(
        zip(
            arrow_table["doc_id"].to_pylist(),
            arrow_table[column].to_pylist(),
            strict=True,
        )
    )


def is_single_python_pass(df: DataFrame) -> bool:
    """Return whether the physical plan has exactly one Python UDF call and no shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return (
        plan.count("ArrowEvalPython") == 1
        and "pythonUDF1" not in plan
        and "Exchange" not in plan
    )
