"""Tokenization and the Arrow files that store token IDs."""

from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterline.llm.plans import TOKENIZER, default_tokenizer_path
from meterline.llm.token_files import (
    PackingConfig,
    TokenFile,
    read_token_documents,
    write_token_files,
)
from meterline.llm.tokenizing import Encoder
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    id_order,
    generate_text,
    make_text_array,
)

FRAGMENTS = [
    *" \n\t\v\x1c\x00\x85\u00a0\u1680\u2003\u3000.,'|<é中🚕7",
    "it",
    "s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def encoder_and_library(name, parse_special_tokens):
    tokenizer_json = (
        default_tokenizer_path().with_name(name).read_text(encoding="utf-8")
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = not parse_special_tokens
    return Encoder(tokenizer_json, parse_special_tokens), reference_tokenizer


def reference_token_ids(text, name=TOKENIZER, parse_special_tokens=False):
    return (
        encoder_and_library(name, parse_special_tokens)[1]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize(
    "kind", [(TOKENIZER, False), (TOKENIZER, True), ("word_bpe_49k.json", False)]
)
@settings(max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
@example(texts=["a<|endoftext", "|> b <|endoftext|>"])
def test_encoder_matches_reference_tokenizer(kind, texts):
    ids, offsets = encoder_and_library(*kind)[0].encode(make_text_array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, *kind) for text in texts
    ]


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(2, pa.uint16()), (70_000, pa.uint32())]
)
def test_documents_round_trip_in_order_through_fixed_length_sequences(
    spark, tmp_path, with_settings, end_id, id_type
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs, output_dir = [
        *EDGE_CASE_DOCS,
        *(Doc(500 - n, "# " + generate_text(n, n)) for n in range(80)),
    ], tmp_path / "ids [50%]"
    config = PackingConfig(end_id, sequence_length=64, batch_sequences=50, pad_id=9)
    manifest = sorted(
        write_token_files(
            documents(spark, docs), output_dir, default_tokenizer_path(), config
        ).collect()
    )

    rows = read_token_documents(spark, output_dir).orderBy("start").collect()
    actual = [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in rows]
    assert Counter(actual) == Counter(
        (doc.doc_id, (*reference_token_ids(doc.text), end_id)) for doc in docs
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc.doc_id for doc in docs), key=id_order
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    assert len(manifest) > 3
    assert sorted(file.name for file in output_dir.iterdir()) == [
        "manifest.parquet",
        *(entry.file for entry in manifest),
    ]
    unmasked_ids = []
    for entry in manifest:
        file = TokenFile(output_dir / entry.file)
        assert len(file) == entry.n_sequences == -(-entry.n_tokens // 64)
        for ids, mask in file:
            assert (len(ids), len(mask), ids.type) == (64, 64, id_type)
            unmasked_ids += ids.filter(mask).to_pylist()
        assert set(file[-1][0][entry.n_tokens % 64 or 64 :].to_pylist()) <= {9}
    assert unmasked_ids == [token for _, ids in actual for token in ids]


def test_reads_are_zero_copy_and_existing_dataset_is_not_overwritten(spark, tmp_path):
    docs_df = documents(spark, [Doc(1, generate_text(1, 5_000))])
    (entry,) = write_token_files(
        docs_df, tmp_path, default_tokenizer_path(), PackingConfig(2)
    ).collect()
    allocated_before = pa.total_allocated_bytes()
    ids, _ = TokenFile(tmp_path / entry.file)[3]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        ids.to_numpy(zero_copy_only=True).tolist()
        == reference_token_ids(generate_text(1, 5_000))[3 * 2048 : 4 * 2048]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tmp_path, default_tokenizer_path(), PackingConfig(2))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), tmp_path, default_tokenizer_path(), PackingConfig(2)
        ).collect()
        == []
    )
    assert read_token_documents(spark, tmp_path).collect() == []
