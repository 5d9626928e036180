"""Five-stage ``meterline.llm`` pipeline that turns raw documents into packed token files.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All stages except
the last preserve their input columns. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterline.llm.decontamination import drop_contaminated
from meterline.llm.frames import store
from meterline.llm.language import filter_by_language, train_language_model
from meterline.llm.mixing import MixConfig, cycling_weights, mix_documents
from meterline.llm.near_duplicates import drop_near_duplicates
from meterline.llm.plans import read_corpus_table, token_digests


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language with a share of at least 40%.

    The model is trained on the documents' own ``lang`` labels. Unlabeled rows are filtered like labeled ones;
    if no row has a label, every text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest ``doc_id`` (nulls last).

    One copy of each duplicate row is kept. Texts without words are not considered duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count, cycling source weights through 1, 2, 3 (nulls last).

    A document appears up to three times, each with its own ``doc_id``. Documents without words are dropped.
    """
    return mix_documents(docs, MixConfig(cycling_weights()))


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return ``doc_id, start, n_tokens, ids_crc32``."""
    return token_digests(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage to read.

    Token files are written to the new directory ``output`` if given, otherwise to application-scoped scratch space.
    """
    docs = read_corpus_table(spark, sf_dir)
    previous_result = None
    for name, stage in STAGES:
        stage = partial(stage, output=output) if stage is pack_tokens else stage
        stage_result = store(stage(spark, docs, sf_dir), name)
        if previous_result:
            previous_result.release()
        docs = stage_result.rows
        previous_result = stage_result
    return docs
