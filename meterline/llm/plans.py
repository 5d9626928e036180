"""Plans that run the corpus operators with production settings on the tables in a dataset directory.

Each plan returns one row per document, with digests in place of large outputs so that runs can be compared.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from meterline.llm import identifiers, katz
from meterline.llm.chat_layouts import extract_canonical_turns
from meterline.llm.chat_templates import (
    BRACKET_TEMPLATE,
    SEGMENT_TURNS,
    Template,
    format_chats,
)
from meterline.llm.decontamination import find_contamination
from meterline.llm.exact_duplicates import build_index
from meterline.llm.frames import broadcast_if_small, stored, text_or_empty
from meterline.llm.language import identify_languages, train_language_model
from meterline.llm.mixing import MixConfig, cycling_weights, plan_mix
from meterline.llm.near_duplicates import find_near_duplicates
from meterline.llm.privacy import (
    PrivacyPolicy,
    find_private_spans,
    find_disclosing_terms,
)
from meterline.llm.sharding import record_size, write_shuffled_shards
from meterline.llm.shingles import SimilarityConfig
from meterline.llm.token_files import (
    PackingConfig,
    read_token_documents,
    write_token_files,
)
from meterline.operators.groups import join_groups
from meterline.storage.paths import PathLike, StoragePath
from meterline.storage.scratch import create_scratch_dir

SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"
PACKING = PackingConfig(end_id=2, parse_special_tokens=True)
# Most identifiers occur in a single text. Requiring a second passage would leave all of these unscored.
PRIVACY_POLICY = PrivacyPolicy(min_passages=1)


def read_corpus_table(
    spark: SparkSession, data_dir: PathLike, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(
        (StoragePath(spark, data_dir) / f"{name}.parquet").literal
    )


def default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE tokenizer, based on the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def chat_digests(turns: DataFrame, template: Template = BRACKET_TEMPLATE) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows and compute each conversation's digests from its formatted text alone.

    SHA-256 hashes cannot be merged, so this report, unlike the formatting step, concatenates a conversation's segments.
    That only requires a shuffle for conversations that span multiple turn ranges.
    """
    message = struct(
        *(col(name).cast("string").alias(name) for name in ("role", "text"))
    )
    canonical = extract_canonical_turns(
        turns.select("conv_id", "turn", message.alias("record"))
    )
    in_first_range = col("turn").between(0, SEGMENT_TURNS - 1).eqNullSafe(True)
    long_chat_ids = broadcast_if_small(
        stored(
            turns.filter(~in_first_range).select("conv_id").distinct(), "long-chats"
        ),
        16,
    )

    def compute_digests(how: str, *group_keys: str) -> DataFrame:
        segments = format_chats(
            join_groups(canonical, long_chat_ids, ["conv_id"], how), template
        )
        return _digest_formatted_chats(segments, template, group_keys)

    short_chat_digests = compute_digests("left_anti", "conv_id", "turn_range")
    return (
        short_chat_digests
        if long_chat_ids.isEmpty()
        else short_chat_digests.union(compute_digests("left_semi", "conv_id"))
    )


def token_digests(docs: DataFrame, output_dir: PathLike | None = None) -> DataFrame:
    """Write token files, to scratch space by default, then read them back and return a digest of each document."""
    output_dir = output_dir or create_scratch_dir(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, default_tokenizer_path(), PACKING)
    written = read_token_documents(docs.sparkSession, output_dir)
    return written.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count the words sampled from each document in a mix with weights 1, 2, 3 and at most three epochs."""
    plan = plan_mix(read_corpus_table(spark, data_dir), MixConfig(cycling_weights()))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count each document's words covered by a ten-word benchmark window, and summarise the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts that share 85% of their five-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(percent=85)
    ).drop("row_key")


def language_model_scores(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on four fifths of the corpus."""
    corpus = katz.tokenize_corpus(
        read_corpus_table(spark, data_dir), learn=~is_held_out(5)
    )
    model = katz.fit(corpus)
    scores = model.score(corpus)
    corpus.table.release()
    return scores.select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.levels[0].tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's spans of identifiers and of terms that disclose one according to corpus statistics."""
    docs = read_corpus_table(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_private_spans(
        docs, find_disclosing_terms(docs, PRIVACY_POLICY), PRIVACY_POLICY
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_TYPES
        ),
        sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which document is retained."""
    return build_index(read_corpus_table(spark, data_dir)).groups().drop("row_key")


def language_predictions(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out(3)))
    )
    switches = greatest(size("segments") - 1, lit(0)).cast("long").alias("switches")
    return predictions.select(
        "doc_id", is_held_out(3).alias("held_out"), "lang_pred", "score", switches
    )


def packed_tokens(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's offset and length in the token files, and the checksum of its token ids."""
    return token_digests(read_corpus_table(spark, data_dir))


def shuffled_shards(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's position in 40 shuffled shards. Shards are balanced by row count and not stable as they grow."""
    output_dir = create_scratch_dir(spark, "shards") / "rows"
    written = write_shuffled_shards(
        read_corpus_table(spark, data_dir), output_dir, SHARDS
    )
    return written.select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _digest_formatted_chats(
    segments: DataFrame, template: Template, group_keys: Sequence[str]
) -> DataFrame:
    parsed = segments.withColumn("turns", template.parse(col("text")))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_segment = struct(
        "turn_range",
        "segment",
        array_join(lines, "").alias("turns"),
        template.masked_text(col("text"), col("loss_spans")).alias("loss"),
    )
    conversations = parsed.groupBy(*group_keys).agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
        sort_array(collect_list(parsed_segment)).alias("parts"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
