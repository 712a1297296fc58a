"""Mix sources to target weights with pivotal dependent rounding, using only DataFrame functions.

A source sampled at a rate of 1.4 includes each document once, plus a second copy with probability 0.4. Independent
draws would miss the target because of sampling variance, so fractional copies are rounded in pairs (Deville and
Tillé, "Unequal probability sampling without replacement through a splitting method", 1998). Each step transfers
word mass between two documents until one is fully selected or rejected, choosing the direction at random so that both
inclusion probabilities are preserved. The undecided document carries over to the next step, first within a small group
and then up an aggregation tree. Each step preserves the total word count and the last undecided document is rounded
to the nearest whole copy, so a source misses its target by at most half a document.

A null source is treated as a separate source. Words are counted without truncation. Null texts have zero words, and
documents without words are never sampled. Rows with a null or duplicate ``doc_id`` are distinguished by text. Rows
with the same source, id and text are rounded as one unit and get the same number of copies. Empty input produces empty
output. Extra columns have no effect, regardless of their names. Draws depend only on row values and the seed, so
results are deterministic under any partitioning.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.functions.text import quoted
from specyard.llm.batches import null_to_empty
from specyard.llm.sampling import uniform_hash
from specyard.operators.groups import skew_join
from specyard.operators.ordered import OrderedGroups, position
from specyard.storage.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Approximate number of documents per node of the aggregation tree.
FAN_IN = 128


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Look up each source's weight in ``weights``, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(*weights: float) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns(
            {"unnamed": F.isnull("source"), "name": null_to_empty("source")}
        )
        ranked = OrderedGroups(keyed, [], ["unnamed", "name"]).annotate(
            keyed, turn=position()
        )
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("turn") - 1) % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


class CorpusMixture:
    """A sampling plan giving the number of copies of each row in ``docs`` (``doc_id``, ``source``, ``text``).

    A budget of ``share`` times the corpus word count is allocated to sources by weight. Each source is capped at
    ``max_copies`` times its own word count, and any excess is redistributed to the others by weight.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        share: float = 1.0,
        max_copies: int = 3,
        seed: int = 0,
        fan_in: int = FAN_IN,
    ):
        if fan_in < 2:
            raise ValueError("a node of the tree needs at least two documents")
        self._docs = docs
        n_words = F.regexp_count(
            null_to_empty("text"), F.lit(r"[^\x20\x09-\x0D]+")
        ).cast("long")
        self._sizes = materialize(
            docs.select(
                _rounding_unit(), F.col("doc_id").cast("long"), n_words.alias("size")
            )
        )
        source_stats = self._sizes.groupBy("unit.source").agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("leaves"),
        )
        sources = materialize(weighting(materialize(source_stats)))
        targets = _with_source_targets(sources, share, max_copies).withColumn(
            "source", F.struct("source")
        )

        units = self._sizes.groupBy("unit").agg(F.sum("size").alias("words"))
        units = skew_join(
            units.withColumn("source", F.struct("unit.source")),
            targets,
            ["source"],
            "unit",
        )
        rate = F.when(
            F.col("words") > 0,
            F.least(F.col("target") / F.col("source_size"), F.lit(max_copies)),
        )
        units = materialize(
            units.drop("source", "weight").withColumn("rate", rate.otherwise(0.0))
        )
        max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
        rounded_up = _sample_units_to_round_up(
            units, max_leaves, fan_in, seed
        ).withColumn("extra", F.lit(1))
        self._units = units.join(rounded_up, "unit", "left").selectExpr(
            "unit",
            "source_size",
            "target",
            "int(floor(rate) + coalesce(extra, 0)) AS copies",
        )

    def plan(self) -> DataFrame:
        """Return each row's ``size`` in words, its source's size and ``target``, words ``taken`` and ``copies``."""
        return self._sizes.join(self._units, "unit").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "unit.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated ``copies`` times and all columns preserved."""
        wrapped = self._docs.select(
            _rounding_unit(), F.struct(*map(quoted, self._docs.columns)).alias("row")
        )
        sampled = wrapped.join(
            materialize(self._units.filter("copies > 0").select("unit", "copies")),
            "unit",
        )
        return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "row.*"
        )


def _rounding_unit() -> Column:
    """Build the key shared by rows that are rounded together. Using a struct keeps joins on it null-safe."""
    key = F.xxhash64(F.col("doc_id").cast("long"), null_to_empty("text"))
    return F.struct(
        F.col("source").cast("string").alias("source"), key.alias("key")
    ).alias("unit")


def _with_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    max_words = max_copies * F.col("source_size").cast("double")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = max_words <= words_per_weight * F.col("weight")
        capped_count, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            share * F.sum("source_size")
            - max_copies * F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))).cast(
                "double"
            ),
        ).first()
        if capped_count == prev_capped_count or not remaining_weight:
            return sources.withColumn(
                "target", F.least(max_words, words_per_weight * F.col("weight"))
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_capped_count = capped_count


def _sample_units_to_round_up(
    units: DataFrame, node_count: int, fan_in: int, seed: int
) -> DataFrame:
    """Return each ``unit`` whose fractional copy is rounded up. ``node_count`` is the maximum leaf count per source."""
    undecided = units.filter("rate > floor(rate)").select(
        "unit.source",
        F.pmod(F.xxhash64("unit", F.lit(seed)), "leaves").alias("node"),
        F.expr(
            "named_struct('key', unit.key, 'words', words, 'mass', words * (rate - floor(rate))) AS open"
        ),
    )
    selected_dfs = []
    while True:
        hash_cols = (F.lit(seed), F.lit(len(selected_dfs)), "source", "open.key")
        candidate = F.struct(
            uniform_hash(*hash_cols).alias("turn"),
            "open",
            uniform_hash(*hash_cols, F.lit("duel")).alias("draw"),
        )
        nodes = undecided.groupBy("source", "node").agg(
            F.sort_array(F.collect_list(candidate)).alias("entrants")
        )
        initial_state = F.expr(
            "named_struct('open', entrants[0].open, 'winners', cast(array() AS array<bigint>))"
        )
        outcome = F.aggregate(
            F.expr("slice(entrants, 2, size(entrants))"),
            initial_state,
            _apply_pivotal_step,
        )
        level_results = materialize(
            nodes.select("source", "node", outcome.alias("outcome"))
        )
        selected_dfs.append(
            level_results.select("source", F.explode("outcome.winners").alias("key"))
        )
        undecided = level_results.selectExpr(
            "source", f"node DIV {fan_in} AS node", "outcome.open"
        )
        if node_count == 1:
            break
        node_count = ceil(node_count / fan_in)
    selected_dfs.append(
        undecided.filter("2 * open.mass >= open.words").select("source", "open.key")
    )
    return reduce(DataFrame.union, selected_dfs).select(
        F.struct("source", "key").alias("unit")
    )


def _apply_pivotal_step(state: Column, candidate: Column) -> Column:
    """Apply one pivotal step to ``candidate`` and return the node's updated undecided document and selected keys.

    A document's ``mass`` is its word count times its probability of getting an extra copy.
    """
    current = state["open"]
    incoming = candidate["open"]
    mass = current["mass"] + incoming["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = F.struct(
            donor.withField("mass", mass - recipient["words"]).alias("open"),
            F.array_append(state["winners"], recipient["key"]).alias("winners"),
        )
        donor_rejected = F.struct(
            recipient.withField("mass", mass).alias("open"),
            state["winners"].alias("winners"),
        )
        return F.when(mass >= recipient["words"], recipient_selected).otherwise(
            donor_rejected
        )

    gain = F.least(current["words"] - current["mass"], incoming["mass"])
    loss = F.least(incoming["words"] - incoming["mass"], current["mass"])
    current_gains = candidate["draw"] * (gain + loss) < loss
    return F.when(current_gains, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )
