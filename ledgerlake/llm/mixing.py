"""Mixing sources to target weights, in SQL expressions alone.

1. Each source gets a target in words. Its documents are laid end to end in a seeded random order, over again if
   the target asks for repeats, and cut into blocks of equal length. The blocks up to the target are its quota.
   The few documents around the target are reordered, so that one of them ends close to it.
2. A multivariate-hypergeometric splitting tree divides the quotas among the output shards.
3. A seeded permutation turns each shard's range of draws into blocks, so no block is drawn twice.
4. Each shard shuffles its own documents.

The plan is made from sizes alone; texts move only when the mixed documents are asked for.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerlake.functions.rows import build_struct
from ledgerlake.llm.corpus import WORD_PATTERN, doc_id, row_struct, sanitized_text
from ledgerlake.llm.hypergeometric import allocate_quotas
from ledgerlake.operators.joins import join_on_id
from ledgerlake.operators.running import (
    count_before,
    with_running_aggregates,
    sum_before,
)
from ledgerlake.session import shuffle_partitions
from ledgerlake.workspace import ScratchTable, materialize

# A prime above any quota, so that multiplying by it permutes the numbers modulo the quota.
_STRIDE = 1_425_089_352_415_399_969
# This many documents on either side of a source's target may change places.
_FITTING_REACH = 32


def _null_safe_source() -> Column:
    """The source inside a struct, where null is a value that joins like any other."""
    return struct(col("source").cast("string").alias("label")).alias("source")


def _document_key(source: Column) -> Column:
    """Beside a row's hash, this keeps documents apart even if their hashes collide."""
    return struct(doc_id(), source).alias("identity")


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources in code-point order, null last, take the pattern's weights in turn."""
    sources = documents.select(col("source").cast("string")).distinct()
    sources = materialize(
        sources.withColumn("is_null", col("source").isNull()), "sources"
    )
    ranked = with_running_aggregates(
        sources, [], ["is_null", "source"], {"rank": count_before()}
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source", get(weights, (col("rank") % len(pattern)).cast("int")).alias("weight")
    )


def _allocate_word_budget(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``source_id`` and ``target``: ``budget`` shared by weight, with what exceeds a cap shared again."""
    given = (
        weights.filter(col("weight") > 0)
        .groupBy(_null_safe_source())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    size = col("source_size")
    weight = col("weight")
    weighted = sizes.join(given, "source", "left").withColumn(
        "demand", try_divide(weight, size)
    )
    has_share = col("demand").isNotNull()
    sources = ScratchTable(
        weighted, "sources", shared_size=F.sum(when(has_share, size))
    )

    # Sources reach their caps in order of falling demand. If those after some source are capped, it and those
    # before it get `level` words per unit of weight. No such guess is above the true level, and one is equal to it.
    folds = {
        "source_id": count_before(),
        "size_before": sum_before(when(has_share, size)),
        "weight_before": sum_before(when(has_share, weight)),
    }
    ranked = with_running_aggregates(sources.rows, [], ["demand", "source"], folds)
    capped = max_epochs * ((sources["shared_size"] or 0) - col("size_before") - size)
    level = when(has_share, (budget - capped) / (col("weight_before") + weight))
    guesses = ScratchTable(ranked, "levels", level=F.max(level))
    target = when(
        has_share, least(max_epochs * size, weight * (guesses["level"] or 0.0))
    ).otherwise(0.0)
    return guesses.rows.select("source", "source_id", size, target.alias("target"))


def _select_best_fit(stretch: Column, end: Column) -> Column:
    """The documents of ``stretch`` that fill it up to about ``end``, each with its new count of words ``before`` it.

    They are tried from the longest down, against the whole number of words nearest to ``end``. The shortest that did
    not fit comes last, if that ends closer.
    """

    def take(state: Column, unit: Column) -> Column:
        taken = array_append(state.taken, unit.withField("before", state.filled))
        return build_struct(
            filled=state.filled + unit.words, taken=taken, spare=state.spare
        )

    def offer(state: Column, unit: Column) -> Column:
        fits = state.filled + unit.words < end + 0.5
        return when(fits, take(state, unit)).otherwise(state.withField("spare", unit))

    def finish(state: Column) -> Column:
        return (
            when(state.filled + state.spare.words / 2 < end, take(state, state.spare))
            .otherwise(state)
            .taken
        )

    empty = build_struct(
        filled=array_min(stretch.before),
        taken=F.slice(stretch, 1, 0),
        spare=get(stretch, -1),
    )
    return aggregate(sort_array(stretch, asc=False), empty, offer, finish)


def _select_partial_epoch(tape: DataFrame) -> DataFrame:
    """The rows of ``tape`` that make up each source's ``rest``: the words that its target asks beyond whole epochs."""
    before = col("before")
    rest = col("rest")
    unit = ["words", "rank", "key", "doc_id", "before"]
    crossing = F.max(
        when((before < rest) & (rest <= before + col("words")), col("rank"))
    )
    # Near either end of the source, the stretch moves inwards and keeps its length.
    centre = greatest(
        least(crossing, F.max("rank") - _FITTING_REACH), lit(_FITTING_REACH)
    )
    centres = materialize(
        tape.filter(rest > 0).groupBy("source_id").agg(centre.alias("centre")),
        "centres",
    )
    located = join_on_id(tape, centres, "source_id", "inner")
    distance = col("rank") - col("centre")
    stretches = located.filter(F.abs(distance) <= _FITTING_REACH).groupBy(
        tape.drop(*unit).columns
    )
    fitted = stretches.agg(collect_list(struct(*unit)).alias("stretch"))
    chosen = fitted.select("*", inline(_select_best_fit(col("stretch"), rest)))
    return (
        located.filter(distance < -_FITTING_REACH)
        .select(tape.columns)
        .unionByName(chosen.select(tape.columns))
    )


def _explode_selected_copies(tape: DataFrame, max_epochs: float) -> DataFrame:
    """A row per copy that is taken, with the position of its ``middle`` among all the words taken of its source."""
    epochs = col("epochs")
    size = col("source_size")
    tape = tape.withColumn("epochs", floor(try_divide("target", size)))
    tape = tape.withColumn("rest", col("target") - epochs * size)
    whole = tape.withColumn("copy", explode(lit(list(range(ceil(max_epochs)))))).filter(
        col("copy") < epochs
    )
    copies = whole.unionByName(_select_partial_epoch(tape).withColumn("copy", epochs))
    middle = col("copy") * size + col("before") + col("words") / 2
    return copies.withColumn("middle", middle).filter(col("middle") < col("target"))


class Mixture:
    """A seeded mix of ``documents`` in which each ``source`` has the share of words that ``weights`` gives it.

    The sources share ``scale`` times the words of the corpus. None is used more than ``max_epochs`` times; what
    it lacks goes to the others by weight. Documents are taken whole. A source misses its target by at most half of
    the shortest one left out around it, and the copies of any two of its documents differ by at most one. The same
    input and seed give the same mix however the input is partitioned.

    A null source is a source like any other; one without a positive weight is left out. A null or blank text has
    no words and is never taken. Rows equal in id, text and source count once each and are taken together.
    Other columns pass through unchanged. An empty table gives an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        *,
        scale: float = 1.0,
        max_epochs: float = 2.0,
        block_words: int = 2**13,
        blocks_per_shard: int = 2**9,
        seed: int = 0,
    ):
        if min(scale, max_epochs, block_words, blocks_per_shard) <= 0:
            raise ValueError(
                "scale, max_epochs and the sizes of blocks and shards must be positive"
            )
        self._documents, self._seed = documents, seed
        size = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")
        measured = documents.select(
            self._key(), _null_safe_source(), doc_id(), size.alias("size")
        )
        sizes = ScratchTable(measured, "sizes", words=F.sum("size"))
        totals = sizes.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = _allocate_word_budget(
            totals, weights, scale * (sizes["words"] or 0), float(max_epochs)
        )
        self._rows = sizes.rows.join(sources, "source")

        quotas = sources.select(
            "source_id", F.ceil(col("target") / block_words).alias("quota")
        )
        self.shards = max(
            ceil((quotas.agg(F.sum("quota")).first()[0] or 0) / blocks_per_shard), 1
        )
        blocks = materialize(
            self._permuted(allocate_quotas(quotas, self.shards, seed)), "blocks"
        )

        units = (
            sizes.rows.filter(col("size") > 0)
            .groupBy("source", "key", "doc_id")
            .agg(F.sum("size").alias("words"))
        )
        folds = {"before": sum_before(col("words")), "rank": count_before()}
        with ScratchTable(
            with_running_aggregates(units, ["source"], ["key", "doc_id"], folds), "tape"
        ) as tape:
            copies = _explode_selected_copies(
                tape.rows.join(sources, "source"), max_epochs
            )
            taken = copies.withColumn("block", floor(col("middle") / block_words))
            placed = taken.join(blocks, ["source_id", "block"]).groupBy(
                "key", _document_key(col("source"))
            )
            self._places = materialize(
                placed.agg(sort_array(collect_list("shard")).alias("shards")), "places"
            )

    def _key(self) -> Column:
        return xxhash64(
            lit(self._seed), doc_id(), sanitized_text(), _null_safe_source()
        ).alias("key")

    def _permuted(self, ranges: DataFrame) -> DataFrame:
        """The ``block`` behind each of the shards' draws."""
        draws = ranges.withColumn(
            "draw", explode(sequence("first", col("first") + col("draws") - 1))
        )
        shift = xxhash64(lit(self._seed), "source_id")
        block = pmod(
            col("draw").cast("decimal(16,0)") * _STRIDE + shift, col("quota")
        ).cast("long")
        return draws.select("source_id", block.alias("block"), "shard")

    def report(self) -> DataFrame:
        """Per input row: its ``size``, its source's size and ``target``, the words ``taken`` and their ``shards``."""
        placed = join_on_id(
            self._rows.select("*", _document_key(col("source"))),
            self._places,
            ["key", "identity"],
        )
        shards = coalesce("shards", array().cast("array<long>"))
        return placed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * F.size(shards)).alias("taken"),
            col("source.label").alias("source"),
            F.size(shards).alias("copies"),
            shards.alias("shards"),
        )

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """The mix: each row as often as it is taken, shard by shard and shuffled within each shard.

        With ``shard_column``, the rows also tell their shard, for example to write a folder for each.
        """
        rows = self._documents.select(
            self._key(), _document_key(_null_safe_source()), row_struct()
        )
        placed = join_on_id(rows, self._places, ["key", "identity"], "inner")
        copies = placed.select(
            "key", "row", posexplode("shards").alias("copy", "shard")
        )
        tasks = min(self.shards, shuffle_partitions(rows.sparkSession))
        dealt = copies.repartitionById(tasks, (col("shard") % tasks).cast("int"))
        shuffled = dealt.sortWithinPartitions("shard", xxhash64("key", "copy"))
        row = (
            col("row").withField(shard_column, col("shard"))
            if shard_column
            else col("row")
        )
        return shuffled.select(row.alias("row")).select("row.*")
