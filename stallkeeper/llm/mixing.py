"""Mix sources to target weights using pivotal sampling (Deville and Tillé 1998). Uses no UDFs.

A source with a sampling rate of 1.3 contributes each document once, plus a second copy with
probability 0.3. Independent Bernoulli draws would only hit the target in expectation. Pivotal
sampling instead pairs two undecided documents and transfers mass (expected word count) between
them until one is selected or rejected, which preserves the total. This runs as a tree reduction:
each node resolves all but one of its documents and passes that one to the next level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stallkeeper.functions.columns import (
    with_column_evaluated_once,
    bind_once,
    coalesce_zero,
)
from stallkeeper.functions.documents import record
from stallkeeper.llm.documents import skew_safe_join, document_key, sanitize_text
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import RowNumber, scan
from stallkeeper.session import materialize, new_scratch_path, scratch_scope

# In Java regex, this matches a run of any characters other than ASCII whitespace.
_WORD_PATTERN = r"\S+"


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The word budget is `budget_share` times the corpus word count, split across sources by weight. Each
    target is capped at `max_repeats` times the source's word count, and the excess is redistributed to
    the other sources. The mix is deterministic for a given `seed`. Each node of the reduction tree holds
    about `fan_in` documents, regardless of source size.
    """

    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self):
        if self.budget_share < 0 or self.max_repeats < 0 or self.fan_in < 2:
            raise ValueError(
                "budget_share and max_repeats cannot be negative, and fan_in is at least 2"
            )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, ordering sources by code point, nulls last."""
    sources_df = materialize(docs.select("source").distinct())
    ranked_df = scan(sources_df, [], [isnull("source"), "source"], position=RowNumber())
    weight = get(
        lit([float(weight) for weight in weight_cycle]),
        ((col("position") - 1) % len(weight_cycle)).cast("int"),
    )
    return ranked_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each document to include when mixing sources by `weights`.

    Adds `size` (word count), `source_size`, `target`, `copies` and `taken` (`size` times `copies`). Each
    source's total `taken` is within half a document of its target.

    A null `source` is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Documents with no words get zero copies. Duplicate rows are
    rounded together as one document of their combined size. Documents of equal size have equal selection
    probability, with draws derived from hashes of the seed, document ID and text.
    """
    return skew_safe_join(
        docs,
        struct(document_key(), _source_key()),
        _build_mix_plan(docs, weights, config),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by the number of `copies` that `plan_mix` assigns it, adding a one-based `copy_no`."""
    copies_df = (
        _build_mix_plan(docs, weights, config)
        .filter(col("copies") > 0)
        .select("key", col("copies").alias("copy_no"))
    )
    selected_df = skew_safe_join(
        docs, struct(document_key(), _source_key()), copies_df, "inner"
    )
    return selected_df.withColumn("copy_no", explode(sequence(lit(1), "copy_no")))


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    spark = docs.sparkSession
    word_count = regexp_count(sanitize_text(), lit(_WORD_PATTERN)).cast("long")
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        sizes_df = docs.select(document_key(), _source_key(), word_count.alias("size"))
        sizes_df = materialize(
            sizes_df.groupBy("doc", "origin", "size").agg(F.sum("size").alias("words"))
        )
        targets_df = _compute_source_targets(
            sizes_df, weights, config.budget_share, config.max_repeats
        )
        sampling_rate = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0.0)
        rates_df = lookup_join(sizes_df, targets_df, "origin").withColumn(
            "rate", sampling_rate
        )
        max_source_docs = targets_df.agg(coalesce_zero(F.max("documents"))).first()[0]
        rounded_up_df = _pivotal_sample(
            rates_df, max_source_docs, config.seed, config.fan_in
        ).withColumn("extra", lit(1))
        copies = (floor("rate") + coalesce_zero("extra")).cast("int")
        plan_df = rates_df.join(rounded_up_df, ["origin", "doc"], "left").select(
            struct("doc", "origin").alias("key"),
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )
        return materialize(plan_df, path=result_path)


def _source_key() -> Column:
    return struct("source").alias("origin")


def _compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute `documents`, `source_size` and `target` for each source.

    Uses water-filling: the words per unit of weight increase until no additional source reaches its cap.
    """
    totals_df = sizes_df.groupBy("origin").agg(
        count("*").alias("documents"), F.sum("words").alias("source_size")
    )
    positive_weights_df = weights.filter(col("weight") > 0).select(
        _source_key(), col("weight").cast("double")
    )
    sources_df = materialize(
        totals_df.join(
            positive_weights_df.groupBy("origin").agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
    )
    weight = coalesce_zero("weight")
    word_cap = max_repeats * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (words_per_weight * weight >= word_cap)
        remaining_budget = budget_share * F.sum("source_size") - coalesce_zero(
            F.sum(when(is_capped, word_cap))
        )
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(words_per_weight * weight, word_cap)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _pivotal_sample(
    rates_df: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the `origin` and `doc` of each document whose `rate` is rounded up."""
    mass = col("rate") % 1 * col("words")
    undecided_df = rates_df.select(
        "origin", "documents", "words", "doc", mass.alias("mass")
    ).filter(col("mass") > 0)
    rounded_up_dfs = []
    while not rounded_up_dfs or fan_in ** len(rounded_up_dfs) < max_source_docs:
        nodes_df = materialize(
            _reduce_level(undecided_df, len(rounded_up_dfs) + 1, seed, fan_in)
        )
        rounded_up_dfs.append(nodes_df.select("origin", explode("filled").alias("doc")))
        undecided_df = nodes_df.select(
            "origin", "documents", "holder.words", "holder.doc", "holder.mass"
        )
    rounded_up_dfs.append(
        undecided_df.filter(2 * col("mass") >= col("words")).select("origin", "doc")
    )
    return reduce(DataFrame.union, rounded_up_dfs)


def _reduce_level(
    undecided_df: DataFrame, level: int, seed: int, fan_in: int
) -> DataFrame:
    """Run one level of the tree reduction and return one row per node.

    `filled` lists the documents that were rounded up, and `holder` is the document with the residual mass.
    Documents are processed longest first, so the one left undecided tends to be short.
    """

    def hash_bucket(salt: str, num_buckets: Column) -> Column:
        return pmod(xxhash64(lit(f"{salt} {seed} {level}"), "doc"), num_buckets)

    node_id = hash_bucket("node", ceil(col("documents") / float(fan_in**level)))
    candidate = struct(
        "words", (hash_bucket("coin", lit(2**53)) / 2**53).alias("coin"), "doc", "mass"
    )
    sorted_candidates = sort_array(collect_list(candidate), asc=False)
    nodes_df = undecided_df.groupBy("origin", "documents", node_id).agg(
        sorted_candidates.alias("entrants")
    )
    initial_state = record(
        holder=col("entrants")[0], filled=F.slice("entrants.doc", 1, 0)
    )
    final_state = aggregate(
        F.slice("entrants", 2, size("entrants")), initial_state, _pivotal_step
    )
    return with_column_evaluated_once(nodes_df, "outcome", final_state).select(
        "origin", "documents", "outcome.*"
    )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Transfer mass between the current `holder` and `challenger` until one is rounded up or down.

    The other becomes the next `holder`. The transfer probabilities preserve each document's expected mass.
    """
    holder = state["holder"]
    rounded_up_docs = state["filled"]
    total_mass = holder["mass"] + challenger["mass"]
    holder_gain = least(holder["words"] - holder["mass"], challenger["mass"])
    holder_loss = least(holder["mass"], challenger["words"] - challenger["mass"])

    def transfer_mass(pair: Column) -> Column:
        recipient, donor = pair[0], pair[1]
        recipient_rounded_up = record(
            holder=donor.withField("mass", total_mass - recipient["words"]),
            filled=array_append(rounded_up_docs, recipient["doc"]),
        )
        donor_rounded_down = record(
            holder=recipient.withField("mass", total_mass), filled=rounded_up_docs
        )
        return when(total_mass >= recipient["words"], recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    holder_is_recipient = challenger["coin"] * (holder_gain + holder_loss) < holder_loss
    return bind_once(
        when(holder_is_recipient, array(holder, challenger)).otherwise(
            array(challenger, holder)
        ),
        transfer_mass,
    )
