"""``python -m meterline.llm``: one command per corpus operator, reading Parquet and writing Parquet or other files."""

import sys
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterline.cli.main import command_parser, main
from meterline.cli.options import (
    OUTPUT_OPTION,
    CommandResult,
    command,
    key_value,
    option,
    positive,
)
from meterline.llm import decontamination, katz, language, mixing, privacy
from meterline.llm.chat_layouts import extract_canonical_turns, build_schema_catalogue
from meterline.llm.chat_templates import BRACKET_TEMPLATE, HEADER_TEMPLATE, format_chats
from meterline.llm.exact_duplicates import drop_exact_duplicates
from meterline.llm.near_duplicates import drop_near_duplicates
from meterline.llm.sharding import write_shuffled_shards
from meterline.llm.shingles import SimilarityConfig
from meterline.llm.token_files import PackingConfig, write_token_files

_DOCUMENTS_OPTION = option("documents", "Parquet files with doc_id and text")
_RECORDS_OPTION = option(
    "records",
    "Parquet files with conv_id, turn and record, which is JSON text or a struct",
)
_SEED_OPTION = option("--seed", "seed of the random choices", type=int, default=0)
_TEMPLATES = {"brackets": BRACKET_TEMPLATE, "headers": HEADER_TEMPLATE}


@command(_RECORDS_OPTION, OUTPUT_OPTION)
def chat_schemas(spark: SparkSession, args: Namespace) -> CommandResult:
    """List chat record schemas and the matching layout for each, if any."""
    return build_schema_catalogue(spark.read.parquet(args.records))


@command(
    _RECORDS_OPTION,
    option(
        "--template", "how turns are marked", choices=_TEMPLATES, default="brackets"
    ),
    OUTPUT_OPTION,
)
def chat(spark: SparkSession, args: Namespace) -> CommandResult:
    """Render chat records in supported layouts as training text with loss spans."""
    return format_chats(
        extract_canonical_turns(spark.read.parquet(args.records)),
        _TEMPLATES[args.template],
    )


@command(
    _DOCUMENTS_OPTION,
    option(
        "--weight",
        "weight of a source",
        type=key_value,
        action="append",
        metavar="SOURCE=W",
        required=True,
    ),
    option(
        "--fraction",
        "size of the mix, as a share of all words",
        type=float,
        default=mixing.MixConfig.fraction,
    ),
    option(
        "--max-epochs",
        "most copies of a document",
        type=positive,
        default=mixing.MixConfig.max_epochs,
    ),
    _SEED_OPTION,
    OUTPUT_OPTION,
)
def mix(spark: SparkSession, args: Namespace) -> CommandResult:
    """Sample documents so that each source's share of the word count matches its weight."""
    weights = mixing.fixed_weights(
        {source: float(weight) for source, weight in args.weight}
    )
    config = mixing.MixConfig(weights, args.fraction, args.max_epochs, args.seed)
    return mixing.mix_documents(spark.read.parquet(args.documents), config)


@command(
    _DOCUMENTS_OPTION,
    option("benchmark", "Parquet files with item_id and text"),
    option(
        "--window",
        "words in a window",
        type=positive,
        default=decontamination.WINDOW_WORDS,
    ),
    option(
        "--spans",
        "cut out the passages instead of dropping their documents",
        action="store_true",
    ),
    OUTPUT_OPTION,
)
def decontaminate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Remove documents or spans that overlap a benchmark."""
    decontaminate_fn = (
        decontamination.remove_contaminated_spans
        if args.spans
        else decontamination.drop_contaminated
    )
    return decontaminate_fn(
        spark.read.parquet(args.documents),
        spark.read.parquet(args.benchmark),
        args.window,
    )


@command(_DOCUMENTS_OPTION, OUTPUT_OPTION)
def dedupe(spark: SparkSession, args: Namespace) -> CommandResult:
    """Deduplicate documents that differ only in whitespace."""
    return drop_exact_duplicates(spark.read.parquet(args.documents))


@command(
    _DOCUMENTS_OPTION,
    option(
        "--percent", "least overlap", type=positive, default=SimilarityConfig.percent
    ),
    OUTPUT_OPTION,
)
def near_dedupe(spark: SparkSession, args: Namespace) -> CommandResult:
    """Remove near-duplicate documents based on five-word shingle overlap."""
    return drop_near_duplicates(
        spark.read.parquet(args.documents), SimilarityConfig(args.percent)
    )


@command(
    _DOCUMENTS_OPTION,
    option("model", "new folder for the model"),
    option("--order", "words in the longest n-gram", type=positive, default=katz.ORDER),
)
def train_lm(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train and save a Katz backoff model."""
    katz.fit(katz.tokenize_corpus(spark.read.parquet(args.documents)), args.order).save(
        args.model
    )


@command(
    _DOCUMENTS_OPTION,
    option("model", "folder of a model that train-lm saved"),
    OUTPUT_OPTION,
)
def score(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compute the log probability and perplexity of each document."""
    model = katz.KatzModel.load(spark, args.model)
    corpus = katz.tokenize_corpus(spark.read.parquet(args.documents))
    scores = model.score(corpus, unseen_words=model.levels[0].tokens + 1)
    return scores.drop("learned").withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


@command(
    _DOCUMENTS_OPTION,
    option(
        "--protect",
        "a phrase to protect besides the direct identifiers",
        action="append",
        default=[],
    ),
    option("--taxonomy", "Parquet files with term and broader, to generalise terms by"),
    option(
        "--everywhere",
        "also change documents that mention nothing protected",
        action="store_true",
    ),
    OUTPUT_OPTION,
)
def sanitise(spark: SparkSession, args: Namespace) -> CommandResult:
    """Mask personal data and the terms that reveal it."""
    policy = privacy.PrivacyPolicy(
        protected_phrases=args.protect, everywhere=args.everywhere
    )
    taxonomy = spark.read.parquet(args.taxonomy) if args.taxonomy else None
    return privacy.sanitise(spark.read.parquet(args.documents), policy, taxonomy)


@command(
    option("labelled", "Parquet files with text and lang"),
    option("model", "new file for the model"),
)
def train_languages(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train a language identification model on labelled documents and save it."""
    language.train_language_model(spark.read.parquet(args.labelled)).save(
        spark, args.model
    )


@command(
    _DOCUMENTS_OPTION,
    option("model", "file of a model that train-languages saved"),
    option(
        "--keep",
        "return the documents of this language instead of a report",
        action="append",
        metavar="LANG",
    ),
    OUTPUT_OPTION,
)
def identify(spark: SparkSession, args: Namespace) -> CommandResult:
    """Identify the language of each document and its segments."""
    docs = spark.read.parquet(args.documents)
    model = language.LanguageModel.load(spark, args.model)
    if args.keep:
        return language.filter_by_language(docs, model, args.keep)
    return language.identify_languages(docs, model).drop("row_key")


@command(
    _DOCUMENTS_OPTION,
    option("folder", "new folder for the Arrow files"),
    option("--tokenizer", "JSON file of the tokenizers library", required=True),
    option("--end-id", "id that closes each document", type=int, required=True),
    option(
        "--length",
        "ids in a sequence",
        type=positive,
        default=PackingConfig.sequence_length,
    ),
    OUTPUT_OPTION,
)
def tokenize(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write token IDs as fixed-length sequences and list the output files."""
    docs = spark.read.parquet(args.documents)
    return write_token_files(
        docs, args.folder, args.tokenizer, PackingConfig(args.end_id, args.length)
    )


@command(
    _DOCUMENTS_OPTION,
    option("folder", "new folder for the shards"),
    option("shards", "how many", type=positive),
    _SEED_OPTION,
)
def shard(spark: SparkSession, args: Namespace) -> CommandResult:
    """Shuffle documents into shards with equal row counts."""
    write_shuffled_shards(
        spark.read.parquet(args.documents), args.folder, args.shards, args.seed
    )


PARSER = command_parser(
    "meterline.llm",
    "Turn a text corpus into training data with Spark.",
    [sys.modules[__name__]],
)

if __name__ == "__main__":
    sys.exit(main(parser=PARSER))
