"""Mixing sources to target weights by systematic sampling. Only built-in functions.

Every document of a source is expected ``target / source_size`` times. These expectations are laid end
to end, shifted by one random offset per source, and a document is emitted once for each integer that
falls into its stretch. The documents stand in order of size, so a source misses its target by no more
than its largest document, and each gets its expectation rounded up or down.

A null ``source`` is a source of its own. A document without words is never drawn. Rows that repeat id,
text and source are drawn together, like one document of their joint size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from meterline.llm.frames import (
    WHITE_SPACE,
    join_lookup,
    repeat_rows,
    row_key,
    stored,
    text_or_empty,
    with_prefix_sums,
    wrap_with_row_key,
)
from meterline.operators.groups import number_rows

# Expected copies and weights are summed as decimals, so that no result depends on the order of additions.
_COPIES_SCALE = 9
_COPIES_TYPE = f"decimal(16,{_COPIES_SCALE})"
_WEIGHT_TYPE = "decimal(38,18)"


@dataclass(frozen=True)
class MixConfig:
    """What to draw.

    ``weight`` is evaluated on a table with one row per ``source``, its ``source_size`` in words and its
    ``source_rank`` from 1 by code point, null last; a null or negative weight is 0. The sources share
    ``fraction`` of all words by weight. A target stops at ``max_epochs`` times its source's size, and the
    excess goes to the other sources, again by weight.
    """

    weight: Column
    fraction: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """The weights of the named sources; all others get none."""
    named = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*named, lit(0.0))


def cycling_weights(period: int = 3) -> Column:
    """Weights 1, 2, ... ``period``, 1, 2, ... for the sources in order of code points, null last."""
    return (col("source_rank") - 1) % period + 1


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for each row. No text is shuffled."""
    draws = repeat_rows(_sample_copy_counts(docs, mix), "repeats")
    return draws.select(
        "row_key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Each document as many times as ``plan_mix`` says."""
    draws = _sample_copy_counts(docs, mix)
    copies = stored(
        draws.filter("copies > 0").select("row_key", "copies"), "mix-copies"
    )
    census = draws.select("row_key", col("repeats").alias("count"))
    drawn = join_lookup(
        wrap_with_row_key(docs, "source"), copies, ["row_key"], 96, "inner", census
    )
    return repeat_rows(drawn, "copies").select("row.*")


def with_source_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add ``target`` to the table of ``source`` and ``source_size``, which has one row per source.

    No task sees all sources, so there may be as many as there are hosts in a crawl.
    """
    ranked = number_rows(
        sources.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "source"],
        "source_rank",
    )
    weight = greatest(mix.weight.cast("double"), lit(0.0))
    capacity = col("source_size") * mix.max_epochs
    weighed = stored(
        ranked.withColumns({"weight": weight, "capacity": capacity}), "mix-weights"
    )
    share = col("weight") * _solve_words_per_weight(weighed, mix.fraction)
    return weighed.select(
        "source",
        "source_size",
        least(col("capacity").cast("double"), share).alias("target"),
    )


def _solve_words_per_weight(sources: DataFrame, fraction: float) -> float:
    """Reshare what the full sources cannot take until no further one fills up.

    This is Newton's method on a concave function, so few passes are needed however many sources fill.
    """
    level = 0.0
    while True:
        is_full = col("capacity") <= col("weight") * level
        unshared = F.sum("source_size") * fraction - F.sum(
            when(is_full, col("capacity")).otherwise(0)
        )
        open_weight = F.sum(when(~is_full, col("weight").cast(_WEIGHT_TYPE))).cast(
            "double"
        )
        raised = sources.agg(try_divide(unshared, open_weight)).first()[0]
        if raised is None or raised <= level:
            return level
        level = raised


def _sample_copy_counts(docs: DataFrame, mix: MixConfig) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+")).cast("long")
    sized = docs.select(
        row_key("source"), col("source").cast("string"), size.alias("size")
    )
    units = stored(
        sized.groupBy("row_key", "source", "size").agg(count("*").alias("repeats")),
        "mix-sizes",
    )
    units = units.withColumn("joint_size", col("size") * col("repeats"))

    sources = units.groupBy("source").agg(F.sum("joint_size").alias("source_size"))
    target_bytes = 2 * coalesce(octet_length("source"), lit(0)) + 64
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0)
    expected = join_lookup(
        units, with_source_targets(sources, mix), ["source"], target_bytes
    ).withColumns(
        {"expected": rate.cast(_COPIES_TYPE), "lot": xxhash64(lit(mix.seed), "row_key")}
    )

    summed = with_prefix_sums(
        expected, ["source"], ["joint_size", "lot", "row_key"], "expected"
    )
    offset = (
        pmod(xxhash64(lit(mix.seed), "source"), lit(10**_COPIES_SCALE))
        / 10**_COPIES_SCALE
    ).cast(_COPIES_TYPE)
    start = col("prefix_sum") % 1 + offset
    return summed.withColumn(
        "copies", (floor(start + col("expected")) - floor(start)).cast("long")
    )
