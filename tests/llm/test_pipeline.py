"""End-to-end tests that check each corpus pipeline stage on sample, edge-case and empty inputs."""

import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ebbline.llm.pii import TaggerTrainingConfig, fit_tagger
from tests.awkward_data import write_table
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import read_table_rows

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture
def run(spark, data_dir, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on documents with extra columns and returns each stage's output."""
    monkeypatch.setattr(
        corpus_pipeline,
        "fit_tagger",
        partial(fit_tagger, training=TaggerTrainingConfig(steps=50)),
    )

    def run_pipeline(rows):
        docs = pa.Table.from_pylist(
            rows, pq.read_schema(f"{data_dir}/documents.parquet")
        )
        for name in (*CONFLICTING_COLUMNS, "score", "matches", "spans"):
            docs = docs.append_column(name, pa.array([name] * len(rows), pa.string()))
        pq.write_table(docs, tmp_path / "documents.parquet")
        for name in ("labels", "benchmark"):
            write_table(tmp_path, name, read_table_rows(data_dir, name), data_dir)
        packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        outputs = {name: pq.read_table(tmp_path / "out" / name) for name in STAGE_NAMES}
        assert all(
            outputs[name].schema.equals(docs.schema) for name in STAGE_NAMES[:-1]
        )
        assert packed.count() == len(outputs["packing"])
        return {name: table.to_pylist() for name, table in outputs.items()}

    return run_pipeline


def test_each_stage_removes_only_targeted_content(run, data_dir):
    docs = read_table_rows(data_dir, "documents")[:400]
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(data_dir, "labels")
        if row["doc_id"] < 400
    }
    words = [
        word
        for doc in docs
        if labels.get(doc["doc_id"])
        for word in doc["text"].split()
        if word.isalpha()
    ]
    rng = random.Random(1)
    benchmark_text = read_table_rows(data_dir, "benchmark")[3]["text"]
    original, contaminated_prefix, pii_prefix, null_id_text = (
        " ".join(rng.choices(words, k=300)) for _ in range(4)
    )
    # The email address is synthetic.
    extra_texts = {
        1001: original,
        1002: original,
        1003: f"{original} more",
        1004: f"{contaminated_prefix} {benchmark_text}",
        None: null_id_text,
    }
    extra_texts |= {1005: f"{pii_prefix} ann@mail.example.org", 1006: None, 1007: ""}
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*extra_texts.items(), (1001, original)]
    ]
    outputs = run(docs + rows)

    filtered, deduped, decontaminated, redacted, packed = (
        [row["doc_id"] for row in outputs[name]] for name in STAGE_NAMES
    )
    assert {doc_id for doc_id in labels if doc_id in filtered} == {
        doc_id for doc_id, quality in labels.items() if quality
    }
    assert [
        filtered.count(doc_id) - deduped.count(doc_id)
        for doc_id in (1001, 1002, 1003, 1004, 1005, None)
    ] == [1, 1, 1, 0, 0, 0]
    assert 1004 not in decontaminated and len(decontaminated) > 0.95 * len(
        deduped
    ) > 0.8 * len(filtered)
    assert set(decontaminated) == set(redacted) == set(packed) >= {1001, 1005, None}
    redacted_by_id = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in outputs["personal_data"]
    }
    assert (redacted_by_id[1001][0], redacted_by_id[1005]) == (
        original,
        (f"{pii_prefix} [EMAIL]", len(pii_prefix) + 8),
    )


def test_empty_input_produces_empty_outputs(run):
    assert run([]) == dict.fromkeys(STAGE_NAMES, [])
