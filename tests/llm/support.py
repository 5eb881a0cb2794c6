"""Synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwright.llm import near_duplicates
from logwright.llm.components import relabel
from logwright.llm.tables import SCHEMAS
from logwright.sources.literals import create_literal_df

# Synthetic edge cases: null, blank, Unicode, control characters and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï\u0301code İ\xa0ß 漢字 🙂\x1c\x00",
    "a\x0bb\x0cc  <|endoftext|> it's",
    "y" * 20_000,
]


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_near_duplicates(num_copies: int) -> dict[int, str]:
    """Return near-duplicates of a text by ID, plus 20 variants at 0.8 similarity, ten of which each match one copy."""
    words = prose(1, 1000).split()
    positions = range(5, 995, 5)
    rng = random.Random(1)
    edits = [rng.sample(positions, 3) for _ in range(num_copies)]
    edits += [
        base_edits + rng.sample([pos for pos in positions if pos not in base_edits], 19)
        for base_edits in edits[:10]
    ]
    edits += [rng.sample(positions, 22) for _ in range(10)]
    return {
        doc_id: " ".join(
            f"edit{doc_id}x{pos}" if pos in edited_positions else word
            for pos, word in enumerate(words)
        )
        for doc_id, edited_positions in enumerate(edits)
    }


def count_relabelled_rows(spark: SparkSession, monkeypatch) -> Accumulator:
    """Patch `near_duplicates.relabel` to count rows assigned a `class_id`, including rows that Spark recomputes."""
    counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    def relabel_and_count(df, column, labels):
        result = relabel(df, column, labels)
        return (
            result.mapInArrow(count_rows, result.schema)
            if column == "class_id"
            else result
        )

    monkeypatch.setattr(near_duplicates, "relabel", relabel_and_count)
    return counter


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(names, lit("own")))


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
