"""Tests for handling invalid UTF-8, as found in web crawls. The invalid bytes are synthetic."""

from holdfast.llm import html_text, licenses, pii, quality, queries, simhash, spotsigs
from holdfast.llm.frames import materialize
from holdfast.operators.frames import project

REPAIRED_TEXT = "caf� au lait, mail kim@example.org"
INVALID_UTF8_BYTES = REPAIRED_TEXT.encode().replace("�".encode(), b"\xe9")


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    text_expr = f"string(IF(id = 0, X'{INVALID_UTF8_BYTES.hex()}', X'{REPAIRED_TEXT.encode().hex()}'))"
    docs_df = materialize(
        project(spark.range(2, numPartitions=1), doc_id="id", text=text_expr)
    )
    untrained_model = quality.fit_quality(
        docs_df, project(docs_df, "doc_id", quality="1")
    )
    for result_df in (
        project(html_text.extract_main_text(docs_df, "text"), extracted="text"),
        licenses.scan_licenses(docs_df),
        pii.detect_pii(docs_df, pii.fit_span_model(docs_df)),
        quality.score_quality(docs_df, untrained_model),
        queries.token_pieces(docs_df),
        simhash.find_near_duplicate_groups(docs_df),
        spotsigs.compare_texts(docs_df),
    ):
        invalid_row, repaired_row = result_df.drop("doc_id", "text").collect()
        assert invalid_row == repaired_row
