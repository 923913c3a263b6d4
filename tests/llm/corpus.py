"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.frames import derive
from tests.support import make_arrow_table, make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "row",
    "all",
    "bin",
    "load",
    "line",
    "slot",
    "home",
    "member",
    "draw",
    "before",
    "redacted",
    "odd.name",
)

# Run many examples, with timing checks disabled to avoid flaky failures on a busy machine.
thorough_settings = settings(
    max_examples=1500, deadline=None, suppress_health_check=[HealthCheck.too_slow]
)

_STOPWORDS = ("the", "of", "and", "to", "in", "is")
_SYLLABLES = ("ba", "ké", "lo", "mu", "nä", "pi", "ro", "su", "ti", "vo", "wa", "ze")


def prose(seed: int, words: int = 200) -> str:
    rng = random.Random(seed)

    def random_word() -> str:
        return (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return "".join(
        random_word() + rng.choice([" "] * 8 + [", ", ".\n"]) for _ in range(words)
    ).strip()


def replace_words(text: str, *positions: int) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"changed{position}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, partitioned by ``doc_id``."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions, "doc_id"
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return derive(df, **dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], "'mine'"))


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "Zwei Wörter",
        "x" * 30_000,
        prose(0, 20_000),
        "😀 日本語\xa0ÀB",
        prose(1),
        prose(1),
    ]
    return [
        *enumerate(texts),
        (8, prose(1)),
        (8, prose(2)),
        (None, prose(3)),
        (None, None),
        (-(2**63), prose(4)),
    ]


def write_corpus(data_dir: Path, rows, labels=()) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def reference_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``has_edge`` takes a pair of row indices."""
    components: list[list[int]] = []
    for node in range(len(ids)):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            *(component for component in components if component not in adjacent),
            [node, *sum(adjacent, [])],
        ]
    min_id_by_node = {}
    for component in components:
        min_id_by_node |= dict.fromkeys(
            component,
            min(
                (ids[node] for node in component if ids[node] is not None), default=None
            ),
        )
    return [min_id_by_node[node] for node in range(len(ids))]
