"""Mix data sources to target weights by upsampling and downsampling their documents.

Tokens are summed per source and the token budget is allocated by weight. A source's sampling rate
is its target divided by its size. Each document is emitted floor(rate) times, plus once more if its
hash-based random value is below the fractional part of the rate. Only built-in Spark functions are
used and the per-source table stays distributed, so high-cardinality sources such as hostnames work.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    when,
)

from duebook.llm.frames import checkpoint_and_release, text_or_empty, pack_row_struct
from duebook.operators.joins import broadcast_or_salted_join
from duebook.operators.numbering import add_row_numbers

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")

# Null-safe join key for ``source``.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    The token budget is ``budget`` times the corpus token count, allocated to sources using the
    weights from ``weigh``. Sampling rates are capped at ``max_rate``, and any excess allocation is
    redistributed to the other sources.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_rate <= 0:
            raise ValueError(
                "the budget must not be negative, and the highest rate be positive"
            )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
        return sources_df.withColumn("weight", coalesce(*cases, lit(default)))

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = add_row_numbers(
            sources_df, [asc_nulls_last("source")], "place", start=0
        )
        weight_index = (col("place") % len(weights)).cast("int")
        return ranked_df.withColumn("weight", lit(list(weights))[weight_index]).drop(
            "place"
        )

    return assign_weights


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Resample documents according to ``plan_mix``, adding a zero-based ``copy`` index.

    An existing ``copy`` column is replaced; all other columns are preserved.
    """
    plan_df = _build_mix_plan(
        docs, pack_row_struct(docs, ["copy"]), config, token_count
    )
    return emit_copies(plan_df).select("row.*", "copy")


def plan_mix(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Add ``PLAN_COLUMNS`` to documents with ``doc_id`` and ``source`` columns.

    ``token_count`` gives each document's size and defaults to ``word_count`` over the full text.
    Null counts are treated as 0, and a null source is its own group. Sources with no tokens or no
    positive weight get no copies. Duplicate rows are each counted and share the same random value,
    as do rows with a null ID and equal size. Empty input produces empty output. Input columns named
    in ``PLAN_COLUMNS`` are replaced. Random values depend only on the seed and the document, so
    sampling is deterministic.
    """
    return _build_mix_plan(
        docs, pack_row_struct(docs, PLAN_COLUMNS), config, token_count
    ).select("row.*", *PLAN_COLUMNS)


def emit_copies(plan_df: DataFrame) -> DataFrame:
    """Explode each ``plan_mix`` row into ``copies`` rows with a zero-based ``copy`` index."""
    copy_index = expr("explode(sequence(0, copies - 1))")
    return plan_df.filter("copies > 0").withColumn("copy", copy_index)


def compute_sampling_rates(doc_sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the total ``size``, weight, token target and sampling rate for each ``source``."""
    totals_df = doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = expr("greatest(CAST(weight AS DOUBLE), 0D)")
    sources_df = checkpoint_and_release(
        config.weigh(checkpoint_and_release(totals_df)).withColumn("weight", weight)
    )
    max_tokens = col("source_size") * float(config.max_rate)
    target = least(
        max_tokens, col("weight") * _tokens_per_weight(sources_df, max_tokens, config)
    )
    rate = expr("coalesce(try_divide(target, source_size), 0D)")
    return sources_df.withColumn("target", target).withColumn("rate", rate)


def _tokens_per_weight(
    sources_df: DataFrame, max_tokens: Column, config: MixtureConfig
) -> float:
    """Compute tokens per unit weight by water-filling until uncapped sources use up the budget."""
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * scale >= max_tokens
        total_tokens, capped_count, capped_tokens, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_tokens).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return scale
        scale = max(
            scale, (config.budget * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_capped_count = capped_count


def _build_mix_plan(
    docs: DataFrame,
    row_struct: Column,
    config: MixtureConfig,
    token_count: Column | None,
) -> DataFrame:
    token_count = greatest(
        word_count() if token_count is None else token_count, lit(0)
    ).cast("bigint")
    doc_sizes_df = docs.select(
        row_struct, "doc_id", "source", token_count.alias("size"), expr(_SOURCE_KEY)
    )
    rates_df = compute_sampling_rates(doc_sizes_df, config).selectExpr(
        _SOURCE_KEY, "source_size", "target", "rate"
    )
    random_value = (
        f"shiftrightunsigned(xxhash64({config.seed:d}L, doc_id, size), 11) / {2**53}D"
    )
    copies = expr(
        f"CAST(floor(rate) AS INT) + IF({random_value} < rate - floor(rate), 1, 0)"
    )
    return broadcast_or_salted_join(
        doc_sizes_df, rates_df, ["source_key"], ["doc_id"]
    ).withColumn("copies", copies)
