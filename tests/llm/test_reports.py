"""Test the built-in reports and the pipeline on the sample corpus."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from crestline.llm import queries
from crestline.llm.tables import SCHEMAS, read_table
from crestline.storage.scratch import materialize
from tests.compare import assert_same_rows, records
from tests.llm import (
    test_near_duplicates,
    test_packing,
    test_personal_data,
    test_quality,
    test_repeats,
    test_secret_scan,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def texts() -> dict:
    return {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}


@pytest.mark.parametrize(
    "query", [queries.quality_report, queries.contamination_report]
)
def test_report_matches_equivalent_sql(spark, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_sample_dir()}/{name}.parquet'"
            )
        result = connection.sql(queries.get_equivalent_sql(query.__name__))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, get_sample_dir()).select(*expected[0]), expected)


def test_near_duplicate_components(spark, texts):
    actual = collect_by_id(queries.near_duplicate_components(spark, get_sample_dir()))
    assert actual == test_near_duplicates.brute_force_near_duplicates(texts, 85)


def test_repeated_passage_report(spark, texts):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": sum(span["end"] - span["start"] for span in row["removed"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for row in test_repeats.brute_force_repeats(texts).values()
    ]
    assert_same_rows(queries.repeated_passage_report(spark, get_sample_dir()), expected)


@pytest.mark.parametrize(
    ("query", "by_form"),
    [
        (queries.personal_data_report, test_personal_data.by_form),
        (queries.secret_report, test_secret_scan.by_form),
    ],
)
def test_span_reports_rarely_differ_from_pattern_baseline(spark, texts, query, by_form):
    rows = collect_by_id(query(spark, get_sample_dir()))
    mismatch_count = 0
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        base_spans = ",".join(
            ":".join(map(str, span)) for span in by_form(texts[doc_id])
        )
        assert row["base_sha256"] == sha256(base_spans.encode()).hexdigest()
        assert all(
            row[name] == base_spans.count(f"{name[2:]}:")
            for name in row
            if name[:2] == "n_"
        )
        mismatch_count += row["spans"] != base_spans
    assert mismatch_count <= 0.003 * len(rows)


def test_page_texts(spark):
    actual = collect_by_id(queries.page_texts(spark, get_sample_dir()), "page_id")
    for page in read_sample_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]]["text"] == "\n\n".join(filter(None, blocks))


def test_toxicity_on_held_out_labels(spark):
    scores = collect_by_id(queries.toxicity_scores(spark, get_sample_dir()))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    held_out_labels = [
        row for row in read_sample_rows("labels") if scores[row["doc_id"]]["held_out"]
    ]
    correct_count = sum(
        scores[row["doc_id"]]["predicted"] == row["toxic"] for row in held_out_labels
    )
    assert correct_count >= 0.94 * len(held_out_labels)


def test_each_pipeline_stage_transforms_previous_output(spark, texts):
    docs = read_table(spark, get_sample_dir(), "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, get_sample_dir()))
        outputs.append(records(docs))
    filtered, deduplicated, decontaminated, redacted = (
        {r["doc_id"]: r["text"] for r in rows} for rows in outputs[:4]
    )

    for label in read_sample_rows("labels"):
        base_failed = test_quality.compute_text_stats(texts[label["doc_id"]])[
            "base_failed"
        ]
        assert (label["doc_id"] in filtered) == (
            label["quality"] == 1 and not base_failed
        )
    components = test_near_duplicates.brute_force_near_duplicates(filtered, 80)
    assert (
        deduplicated
        == {n: filtered[n] for n in filtered if components[n]["kept"]}
        != filtered
    )
    contamination = collect_by_id(queries.contamination_report(spark, get_sample_dir()))
    assert (
        decontaminated
        == {
            n: deduplicated[n]
            for n in deduplicated
            if not contamination[n]["contaminated"]
        }
        != deduplicated
    )
    assert redacted.keys() == decontaminated.keys() and redacted != decontaminated
    for doc_id, text in redacted.items():
        assert not test_secret_scan.by_form(text)
        assert text == decontaminated[doc_id] or test_secret_scan.by_form(
            decontaminated[doc_id]
        )
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[3])
    sequence_count = test_packing.check_pieces(outputs[4], redacted, 1024)
    assert sequence_count <= 1.02 * sum(row["length"] for row in outputs[4]) / 1024


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300),
        generate_text(300),
        generate_text(200, 1),
    ]
    ids = [*range(7), 6, None]
    null_columns = dict.fromkeys(["lang", "source", "n_chars"], [None] * 9)
    docs = documents(
        spark,
        texts,
        ids,
        **null_columns,
        **make_conflicting_columns(9, "kept", "contaminated", "spans"),
    )
    output_ids = {
        row["doc_id"] for row in records(stage(spark, docs, get_sample_dir()))
    }
    assert output_ids - {None} == ({6} if name == "quality_rules" else set(range(7)))
    assert stage(spark, docs.limit(0), get_sample_dir()).isEmpty()
