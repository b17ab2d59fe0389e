import random
import zlib

import pytest

import corpus_pipeline
from shelfcast.llm.__main__ import main
from shelfcast.llm.queries import packed_sequences, read_table
from shelfcast.sources.scratch import materialize
from tests.llm.support import documents, apply_random_edits, random_text
from tests.support import data_dir

PIECE_COLUMNS = [
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
]


def test_each_stage_removes_only_the_documents_it_targets(spark):
    rng = random.Random(16)
    source_dir = data_dir("sf0.01")
    clean = {
        doc_id: random_text(rng, rng.randint(100, 300)) for doc_id in range(120)
    } | {120: random_text(rng, 30_000)}
    unique_text = random_text(rng, 200)
    passage = " ".join(clean[3].split()[10:70])
    # All test cases are synthetic.
    low_quality = {
        200 + n: random_text(rng, 80).upper().replace(" ", "!! ") for n in range(15)
    } | {220: None, 221: " "}
    toxic = {300: f"{random_text(rng, 40)} idiot moron worthless scum"}
    duplicates = {
        400: clean[1],
        401: apply_random_edits(rng, clean[2], 1),
        None: random_text(rng, 100),
    }
    overlapping = {500: f"{unique_text}\n{passage}", 501: passage}
    rows = [
        *(clean | low_quality | toxic | duplicates | overlapping).items(),
        (7, clean[7]),
    ]
    docs_df = documents(
        spark,
        rows,
        clashing="n_chars kept row place part others toxic back`tick dotted.name",
    )

    ids_before = {doc_id for doc_id, _ in rows}
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, source_dir))
        assert result_df.columns == docs_df.columns
        docs_df, ids_after = result_df, {
            row.doc_id for row in result_df.select("doc_id").collect()
        }
        removed_by_stage.append(ids_before - ids_after)
        ids_before = ids_after
    assert removed_by_stage == [set(low_quality), set(toxic), set(duplicates), {501}]
    expected = [
        (doc_id, text, len(text), "my row")
        for doc_id, text in (clean | {500: unique_text}).items()
    ]
    assert (
        sorted(docs_df.select("doc_id", "text", "n_chars", "row").collect()) == expected
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir).collect()
    } == ids_before


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_expected_schema(spark, name, stage):
    docs_df = read_table(spark, data_dir("sf0.001"), "documents").limit(0)
    result_df = materialize(stage(spark, docs_df, data_dir("sf0.001")))
    assert result_df.count() == 0
    assert (
        result_df.columns == PIECE_COLUMNS
        if name == "packing"
        else result_df.dtypes == docs_df.dtypes
    )


def test_later_stages_keep_null_and_blank_texts(spark):
    docs_df = documents(spark, [(1, None), (2, None), (3, ""), (4, " ")])
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = materialize(stage(spark, docs_df, data_dir("sf0.001")))
    assert sorted(
        (row.doc_id, row.length, row.offset) for row in docs_df.collect()
    ) == [(n + 1, 1, n) for n in range(4)]


def test_pipeline_runs_end_to_end_on_stored_documents(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001")).toPandas()
    labels = read_table(spark, data_dir("sf0.001"), "labels").toPandas()
    retention_rate = (
        labels.doc_id.isin(pieces.doc_id)
        .groupby((labels.quality == 1) & (labels.toxic == 0))
        .mean()
    )
    assert (
        list(pieces) == PIECE_COLUMNS
        and retention_rate[True] > 0.8
        and retention_rate[False] < 0.2
    )


def test_cli_writes_query_result_to_parquet(spark, tmp_path):
    main(
        [
            "licence_labels",
            "--source",
            data_dir("sf0.001"),
            "--target",
            str(tmp_path / "labels"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "labels")).where("labels <> ''").count() > 0
    )


def test_written_training_sequences_match_packing_plan(spark, tmp_path):
    main(
        [
            "training_sequences",
            "--source",
            data_dir("sf0.001"),
            "--target",
            str(tmp_path / "sequences"),
        ]
    )
    ids_by_sequence = dict(
        spark.read.parquet(str(tmp_path / "sequences"))
        .select("sequence_id", "ids")
        .collect()
    )
    pieces = packed_sequences(spark, data_dir("sf0.001")).collect()
    assert sum(map(len, ids_by_sequence.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                ids_by_sequence[piece.sequence_id][4 * piece.offset :][
                    : 4 * piece.length
                ]
            )
            == piece.ids_crc32
        )
