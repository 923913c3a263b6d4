"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its output is written as Parquet to shared storage, so losing an executor never recomputes an earlier stage.
Every stage tolerates nulls, empty text, duplicate rows and extra columns; see each operator for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import mixing, packing, pii, quality, simhash
from holdfast.llm.frames import materialize
from holdfast.llm.queries import (
    SOURCE_WEIGHTS,
    quality_model,
    read_corpus_table,
    token_pieces,
)
from holdfast.scratch import scratch_folder
from holdfast.session import build_session
from holdfast.sources.tables import table_path, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    return quality.filter_by_quality(docs, quality_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each connected component (Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return pii.redact_pii(docs, pii.fit_span_model(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep the original id."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    # Materialize between tokenizing and packing so that a task never needs two Python workers at once.
    packed_df = packing.pack(materialize(token_pieces(docs)))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Stage outputs are saved to ``output_dir``, if given."""
    output_dir = output_dir or scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(output_dir, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session("holdfast corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
