"""Queries that run the corpus operators with production settings on a folder of tables.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality (1 good, 0 bad) for a subset of the documents
``pages``       page_id, url, html
``embeddings``  vec_id, embedding
"""

import os

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.llm import (
    html_text,
    licenses,
    mixing,
    packing,
    pii,
    quality,
    search,
    sharding,
    simhash,
)
from holdfast.llm.pii_patterns import BASE_KINDS
from holdfast.operators.frames import derive, project
from holdfast.scratch import checkpoint, scratch_folder
from holdfast.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)

# Hold out 20% of the labels from training to evaluate the classifier.
_IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

# DuckDB reference query for nearest_vectors. It sorts all scores, so it is only suitable for small test tables.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT
        wanted.row_no,
        wanted.vec_id AS query_id,
        found.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(wanted.vector, found.vector)]), 0)::BIGINT AS score
    FROM vectors AS wanted
    JOIN vectors AS found ON found.vec_id != wanted.vec_id
    WHERE wanted.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def token_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return byte-level token pieces with their ``ids_crc32`` checksum. The folder defaults to ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return derive(
        packing.tokenize_and_split(docs, tokenizer_file), ids_crc32="crc32(token_ids)"
    )


def quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality.QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    return quality.fit_quality(
        docs, read_corpus_table(spark, folder, "labels").filter(f"NOT {_IS_HOLDOUT}")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its tokens."""
    return packing.pack(
        token_pieces(read_corpus_table(spark, folder)).drop("token_ids")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document, with each notice formatted as ``license:start:end``."""
    return project(
        licenses.scan_licenses(read_corpus_table(spark, folder)),
        "doc_id",
        n_notices="bigint(size(notices))",
        licenses="array_join(array_sort(array_distinct(notices.license)), ',')",
        containment="array_max(notices.containment)",
        spans="array_join(transform(notices, each -> concat_ws(':', each.license, each.start, each.end)), ',')",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = html_text.extract_main_text(
        read_corpus_table(spark, folder, "pages")
    )
    return project(
        extracted_df, "page_id", "url", "text", n_chars="bigint(char_length(text))"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of at most 64 MiB of text and read them back with their ``shard_id``."""
    sharded_df = sharding.assign_shards(read_corpus_table(spark, folder))
    return sharding.write_shards(
        sharded_df, files.join(scratch_folder(spark), "shards")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 150% of the corpus, upsampling sources at most 2x."""
    sizes_df = checkpoint(
        project(
            read_corpus_table(spark, folder), "doc_id", "source", size=mixing.WORD_COUNT
        )
    )
    plan_df = derive(mixing.plan_mix(sizes_df, SOURCE_WEIGHTS), taken="size * copies")
    return project(
        plan_df, "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability, predicted label at a threshold of 0.3, and holdout flag."""
    docs = read_corpus_table(spark, folder)
    scored_df = derive(
        quality.score_quality(docs, quality_model(spark, docs, folder)),
        held_out=_IS_HOLDOUT,
    )
    return project(
        scored_df,
        "doc_id",
        "held_out",
        "score",
        predicted=f"int(score >= {quality.THRESHOLD}D)",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th vector, with both sides quantized to 1/256."""
    vectors_df = search.quantize(read_corpus_table(spark, folder, "embeddings"))
    return search.top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id among its near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(read_corpus_table(spark, folder))
    return derive(groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind, a base span hash, and all spans as ``kind:start:end``."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    docs = read_corpus_table(spark, folder)
    pii_df = derive(
        pii.detect_pii(docs, pii.fit_span_model(docs)),
        base="filter(spans, span -> span.is_base)",
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = '{kind}')))"
        for kind in BASE_KINDS
    }
    return project(
        pii_df,
        "doc_id",
        **counts,
        base_sha256=f"sha2({format_spans_sql('base')}, 256)",
        spans=format_spans_sql("spans"),
    )
