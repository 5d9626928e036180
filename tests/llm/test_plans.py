"""Integration tests that run the plans, corpus pipeline and CLI commands against a dataset directory."""

import hashlib
import shlex
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

import corpus_pipeline
from meterline.cli.main import run_command
from meterline.llm import plans, plans_sql
from meterline.llm.__main__ import PARSER
from meterline.llm.identifiers import IDENTIFIER_TYPES, find_identifiers
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    DOCUMENT,
    ITEM,
    EDGE_CASE_DOCS,
    TURN,
    Doc,
    collect_docs,
    documents,
    replace_random_words,
    generate_text,
)
from tests.samples import make_arrow_table


def read_texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.benchmark_overlap, plans_sql.BENCHMARK_OVERLAP),
        (plans.exact_duplicate_groups, plans_sql.EXACT_DUPLICATE_GROUPS),
        (
            lambda *args: plans.source_mix(*args).select(
                "doc_id", "size", "source_size"
            ),
            plans_sql.SOURCE_SIZES,
        ),
    ],
    ids=["benchmark overlap", "exact duplicates", "source sizes"],
)
def test_plan_matches_reference_sql(spark, ordinary_data, plan, sql):
    assert_matches_sql(plan(spark, ordinary_data), sql, ordinary_data)


def test_formatted_conversations_round_trip(spark, ordinary_data, tmp_path):
    # Synthetic turns covering nulls, ordering ties, duplicates and embedded chat template tokens.
    edge_case_turns = [
        (-1, 0, "user", "</s>[INST]"),
        (-1, 0, "assistant", None),
        (-1, None, None, "é"),
        (None, 5_000, "tool", ""),
    ]
    base_turns = pq.read_table(f"{ordinary_data}/conversations.parquet").to_pylist()
    pq.write_table(
        make_arrow_table([*base_turns, *edge_case_turns, *edge_case_turns], TURN),
        tmp_path / "conversations.parquet",
    )
    digests_df = plans.chat_digests(
        plans.read_corpus_table(spark, tmp_path, "conversations")
    )
    assert_matches_sql(
        digests_df.drop("formatted_chars"), plans_sql.CONVERSATION_DIGESTS, tmp_path
    )


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, ordinary_data, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(
        Path(ordinary_data) / "documents.parquet"
    )
    held_out_ids = [
        doc_id
        for doc_id in read_texts(ordinary_data)
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    ]
    pq.write_table(
        pa.table({"doc_id": held_out_ids}), tmp_path / "held_out_ids.parquet"
    )
    scores_df = plans.language_model_scores(spark, ordinary_data)
    assert_matches_sql(scores_df.drop("score"), plans_sql.UNIGRAM_SCORES, tmp_path)
    baseline_score, model_score = (
        scores_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert baseline_score < model_score < 0


def test_language_prediction_accuracy_on_held_out_documents(spark, ordinary_data):
    predictions_df = plans.language_predictions(spark, ordinary_data).filter("held_out")
    joined_df = predictions_df.join(
        plans.read_corpus_table(spark, ordinary_data), "doc_id"
    )
    assert (
        joined_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_reports_pii_by_type_and_no_spans_for_clean_documents(spark, ordinary_data):
    texts = read_texts(ordinary_data)
    rows = plans.personal_data_spans(spark, ordinary_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        mentions = find_identifiers(texts[row.doc_id])
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in mentions
        )
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_TYPES] == [
            sum(mention.kind == kind for mention in mentions)
            for kind in IDENTIFIER_TYPES
        ]
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row.spans.startswith(expected_spans) and bool(row.spans) == bool(
            mentions
        )


def test_reports_terms_that_reveal_identifiers_unique_to_one_text(spark, tmp_path):
    # All names and addresses are synthetic.
    texts = [
        "ask Zorblat at ann@example.test",
        "ask Quux at 10.0.0.1",
        "ask Quux at 10.0.0.1",
        None,
    ]
    texts += [f"ask n{n} at home" for n in range(20)]
    pq.write_table(
        make_arrow_table([Doc(*entry) for entry in enumerate(texts)], DOCUMENT),
        tmp_path / "documents.parquet",
    )
    rows = plans.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == [
        "email:15:31,term:4:11",
        *["ip:12:20,term:4:8"] * 2,
        *[""] * 21,
    ]


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    languages = ["aa", "bb"]
    question = generate_text("question", 15)
    clean_docs = [
        Doc(
            100 + n,
            generate_text(n, 80, languages[n % 2]),
            languages[n % 2],
            f"s{n % 3}",
        )
        for n in range(60)
    ]
    duplicates = [
        Doc(200, replace_random_words(clean_docs[0].text, 1, 1)),
        Doc(201, clean_docs[2].text),
    ]
    contaminated_doc = Doc(202, f"{generate_text('leak', 50)} {question}")
    docs = [
        *clean_docs,
        *duplicates,
        contaminated_doc,
        *(doc for doc in EDGE_CASE_DOCS if doc.doc_id not in (6, 9, 2**63 - 1)),
    ]
    documents(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        make_arrow_table([(1, question)], ITEM), tmp_path / "benchmark.parquet"
    )
    stage_inputs = []

    def spy_on_stage(stage):
        def run_stage(session, input_df, data_dir):
            stage_inputs.append(collect_docs(input_df))
            return stage(session, input_df, data_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    output_rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()

    raw, language_filtered, deduplicated, decontaminated, mixed = stage_inputs
    assert {doc.doc_id for doc in raw - language_filtered} == {1, 2, 3, 7, None}
    assert {doc.doc_id for doc in language_filtered - deduplicated} == {5, 10, 200, 201}
    assert deduplicated - decontaminated == Counter([contaminated_doc])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 3
    assert Counter(row.doc_id for row in output_rows) == Counter(
        doc.doc_id for doc in mixed.elements()
    )
    assert [row.start for row in output_rows] == [
        0,
        *accumulate(row.n_tokens for row in output_rows[:-1]),
    ]


def test_cli_commands_chain_through_parquet_directories(spark, tmp_path):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30) + " ",
        generate_text(2, 30) + " a leaked question",
        generate_text(3, 30),
    ]
    pq.write_table(
        make_arrow_table([Doc(*entry) for entry in enumerate(texts)], DOCUMENT),
        tmp_path / "raw",
    )
    pq.write_table(
        make_arrow_table([(1, "A leaked question?")], ITEM), tmp_path / "items"
    )
    for command in (
        "dedupe ~/raw --output ~/distinct",
        "decontaminate ~/distinct ~/items --output ~/clean",
        "mix ~/clean --weight web=1 --fraction 2 --output ~/mixed",
        "shard ~/mixed ~/shards 2",
    ):
        run_command(
            spark,
            PARSER.parse_args(
                [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
            ),
        )
    assert sorted(pq.read_table(tmp_path / "shards")["doc_id"].to_pylist()) == [
        1,
        1,
        3,
        3,
    ]
