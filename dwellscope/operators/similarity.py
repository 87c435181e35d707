"""Exact top-k cosine similarity search over one-hot encodings, without a cross join.

Two rows with ``a`` and ``b`` non-null attributes, ``m`` of them equal, have cosine similarity
``m / sqrt(a * b)``, so the score depends only on a row's *profile* (its attribute tuple).
An inverted index maps each subset of attribute values to the top ``k`` profiles containing it,
and a query looks up its own subsets. The result is exact: a true top-k profile is always found
under the subset it shares with the query, because any profile that displaced it from that
posting list would also outrank it in the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dwellscope.functions.numbers import rounded_sort_key
from dwellscope.operators.joins import join_lookup
from dwellscope.operators.ranking import collect_lowest_ids, top_k
from dwellscope.sizing import (
    repartition_for_fanout,
    repartition_if_large,
    core_aligned_partition_count,
)
from dwellscope.workspace import materialize

# Scores are compared at this precision, with ties broken by lowest id.
SCORE_DECIMALS = 9
# Each task groups, scores and sorts the candidate matches of the owners in its partition.
MAX_PICKS_PER_TASK = 1_500_000

# Leading with the hash makes partitioning and sorting by profile cheap.
_PROFILE_KEY = ["_hash", "profile"]


def similarity_sort_order() -> Column:
    """Return a descending sort expression on the rounded ``sim_score``."""
    return rounded_sort_key("sim_score", SCORE_DECIMALS).desc()


@dataclass(frozen=True)
class SimilaritySearch:
    """Top-k similarity search over a catalog, for query rows with the same attribute columns.

    ``profiles`` holds each profile with its ``k`` lowest ids, and is keyed by the lowest one.
    ``shelves`` is the inverted index from each subset to its top-ranked profiles.
    """

    profiles: DataFrame
    shelves: DataFrame
    attributes: Sequence[str]
    profile: Column
    k: int
    required: Sequence[str] = ()

    @classmethod
    def over(
        cls, catalog: DataFrame, id_column: str, attributes: Sequence[str], k: int
    ) -> SimilaritySearch:
        """Index ``catalog``. Index size scales with distinct profiles, not row count."""
        profile = _build_profile_struct(catalog, attributes)
        profiled = catalog.select(id_column, profile).withColumn(
            "_hash", xxhash64("profile")
        )
        profiled = repartition_if_large(profiled, catalog.count(), id_column)
        profiles = materialize(
            collect_lowest_ids(profiled, _PROFILE_KEY, id_column, k).drop("_hash")
        )

        postings = _subsets(
            profiles.withColumn("size", size("ids")), attributes
        ).selectExpr(
            "xxhash64(subset) AS shelf",
            "subset",
            # Fewer attributes give a higher score, unless nothing is shared and all scores are 0.
            "IF(shared > 0, filled, 1) AS filled",
            "first_id",
            "size",
        )
        inverted_index = (
            top_k(postings, ["shelf", "subset"], ["filled", "first_id"], k)
            .groupBy("shelf", "subset")
            .agg(
                sort_array(collect_list(struct("filled", "first_id"))).alias("offers"),
                F.sum("size").alias("offered_rows"),
            )
        )
        return cls(
            profiles, materialize(inverted_index.drop("shelf")), attributes, profile, k
        )

    def narrowed(self, k: int, required: Sequence[str] = ()) -> SimilaritySearch:
        """Return a copy limited to ``k`` results that match the query on ``required`` attributes.

        Required attributes still contribute to the score.
        """
        if k > self.k:
            raise ValueError(f"The index holds lists of {self.k}, not of {k}.")
        return replace(self, k=k, required=required)

    def join(self, wishes: DataFrame, id_column: str) -> DataFrame:
        """Return one row per query and match, adding ``rank``, ``match_id`` and ``sim_score``."""
        return self._row_per_match(wishes, id_column, col("matches"))

    def join_others(self, catalog_rows: DataFrame, id_column: str) -> DataFrame:
        """Like ``join`` for catalog rows: return the top ``k - 1``, excluding self-matches."""
        other_matches = F.filter(
            "matches", lambda match: match["match_id"] != col(id_column)
        )
        return self._row_per_match(
            catalog_rows, id_column, F.slice(other_matches, 1, self.k - 1)
        )

    def pool(
        self,
        wishes: DataFrame,
        owner_column: str,
        best: int | None = None,
        row_count: int = 0,
    ) -> DataFrame:
        """Union the matches of each owner's queries, scored by mean similarity to those queries.

        Returns ``owner_column``, ``match_id``, the match's ``profile`` and ``sim_score``. Mean
        cosine similarity is a single dot product with the centroid of the query unit vectors, so
        the cost per owner is linear rather than quadratic in the number of queries. ``best``
        limits the matches per owner, breaking ties by lowest id. ``row_count`` estimates the
        number of query rows in ``wishes`` and is only used to size partitions for grouping them.
        """
        profiled = repartition_if_large(
            wishes.select(owner_column, self.profile),
            row_count,
            owner_column,
            "profile",
        )
        query_counts = materialize(profiled.groupBy(owner_column, "profile").count())
        # A profile's ids are matched in ascending order, so a count identifies the matched ids.
        match_counts = (
            self._matches(query_counts).groupBy(*_PROFILE_KEY, "first_id").count()
        )
        match_counts = materialize(
            match_counts.selectExpr("profile", "first_id", "count AS taken")
        )

        # Queries are already aggregated to one row per owner and profile, even for heavy owners.
        cores = query_counts.sparkSession.sparkContext.defaultParallelism
        num_partitions = core_aligned_partition_count(
            query_counts.count() * self.k, MAX_PICKS_PER_TASK, cores
        )
        query_counts = query_counts.repartition(num_partitions, owner_column)
        candidates = (
            join_lookup(
                query_counts,
                match_counts,
                ["profile"],
                "inner",
                spread_by=[owner_column],
            )
            .groupBy(owner_column, "first_id")
            .agg(F.max("taken").alias("taken"))
        )
        candidates = join_lookup(
            candidates, self.profiles, ["first_id"], "inner", spread_by=[owner_column]
        )
        dot_product = sum(
            coalesce(col("taste")[key], lit(0.0)) for key in self._entries()
        )
        score = try_divide(
            dot_product, sqrt(_count_non_null_attributes(self.attributes))
        )
        scored = candidates.join(
            self._tastes(query_counts, owner_column), owner_column, "left"
        ).withColumn("sim_score", coalesce(score, lit(0.0)))
        match_id = explode(F.slice("ids", 1, col("taken"))).alias("match_id")
        columns = [owner_column, match_id, "profile", "sim_score"]
        if best is None:
            return scored.select(*columns)
        # A profile's matches tie and include its first id, so pruning to the top profiles is safe.
        profiles = scored.select(
            owner_column, "first_id", "ids", "taken", "profile", "sim_score"
        )
        top_profiles = top_k(
            profiles, [owner_column], [similarity_sort_order(), "first_id"], best
        )
        return top_k(
            top_profiles.select(*columns),
            [owner_column],
            [similarity_sort_order(), "match_id"],
            best,
        )

    def _row_per_match(
        self, wishes: DataFrame, id_column: str, matches: Column
    ) -> DataFrame:
        profiled = wishes.select("*", self.profile)
        match_struct = struct("rank", "match_id", "sim_score")
        matches_by_profile = materialize(
            self._matches(profiled)
            .groupBy(*_PROFILE_KEY)
            .agg(sort_array(collect_list(match_struct)).alias("matches"))
            .drop("_hash")
        )
        joined = join_lookup(
            profiled, matches_by_profile, ["profile"], "inner", spread_by=[id_column]
        )
        return joined.select("*", posexplode(matches).alias("_place", "_match")).select(
            *wishes.columns,
            (col("_place") + 1).alias("rank"),
            "_match.match_id",
            "_match.sim_score",
        )

    def _matches(self, profiled: DataFrame) -> DataFrame:
        """Rank the matches per distinct ``profile``, with each matched profile's ``first_id``."""

        def score(posting: Column) -> Column:
            cosine = col("shared") / sqrt(col("filled") * posting["filled"])
            return when(col("shared") > 0, cosine).otherwise(0.0)

        query_subsets = _subsets(
            profiled.select("profile").distinct(), self.attributes, self.required
        )
        posting_lists = join_lookup(
            query_subsets, self.shelves, ["subset"], "inner", spread_by=["_hash"]
        )
        # A posting list covering at least k rows gives a score lower bound for pruning the others.
        min_score = when(col("offered_rows") >= self.k, score(element_at("offers", -1)))
        threshold = coalesce(
            F.max(min_score).over(Window.partitionBy(*_PROFILE_KEY)), lit(0.0)
        )
        scores = (
            posting_lists.withColumn("bar", threshold - 10.0**-SCORE_DECIMALS)
            .where(score(element_at("offers", 1)) >= col("bar"))
            .withColumn("offer", explode("offers"))
            .groupBy(*_PROFILE_KEY, "offer.first_id")
            .agg(F.max(score(col("offer"))).alias("sim_score"))
        )
        top_profiles = top_k(
            scores, _PROFILE_KEY, [similarity_sort_order(), "first_id"], self.k
        )
        ids_by_profile = self.profiles.drop("profile")
        candidates = join_lookup(
            top_profiles, ids_by_profile, ["first_id"], "inner", spread_by=["_hash"]
        )
        candidates = candidates.withColumn("match_id", explode("ids")).drop("ids")
        return top_k(
            candidates,
            _PROFILE_KEY,
            [similarity_sort_order(), "match_id"],
            self.k,
            rank="rank",
        )

    def _tastes(self, query_counts: DataFrame, owner_column: str) -> DataFrame:
        """Compute each owner's mean unit vector as a map from one-hot feature name to weight."""
        query_fraction = col("count") / F.sum("count").over(
            Window.partitionBy(owner_column)
        )
        weight = try_divide(
            query_fraction, sqrt(_count_non_null_attributes(self.attributes))
        )
        return (
            query_counts.withColumn("weight", weight)
            .select(
                owner_column, "weight", explode(array(*self._entries())).alias("entry")
            )
            .dropna()
            .groupBy(owner_column, "entry")
            .agg(F.sum("weight").alias("weight"))
            .groupBy(owner_column)
            .agg(
                map_from_entries(collect_list(struct("entry", "weight"))).alias("taste")
            )
        )

    def _entries(self) -> list[Column]:
        """Return the one-hot feature name for each attribute, or null if the attribute is null."""
        return [
            expr(f"concat('{index}=', profile.`{name}`)")
            for index, name in enumerate(self.attributes)
        ]


def _build_profile_struct(catalog: DataFrame, attributes: Sequence[str]) -> Column:
    """Build the attribute struct, with doubles as strings so Spark won't rebuild it to compare."""
    dtypes = dict(catalog.dtypes)
    # Adding 0 normalizes -0.0 to 0.0.
    fields = (
        (
            f"string(`{name}` + 0D) AS `{name}`"
            if dtypes[name] == "double"
            else f"`{name}`"
        )
        for name in attributes
    )
    return expr(f"struct({', '.join(fields)})").alias("profile")


def _subsets(
    profiles: DataFrame, attributes: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Explode each profile into every ``subset`` of its values that includes ``required``.

    ``filled`` counts the profile's non-null values, and ``shared`` is the subset size.
    """
    bits = {name: 1 << index for index, name in enumerate(attributes)}
    required_mask = sum(bits[name] for name in required)
    masks = [
        str(mask)
        for mask in range(1 << len(bits))
        if mask & required_mask == required_mask
    ]
    null_mask = " + ".join(
        f"IF(profile.`{n}` IS NULL, {bit}, 0)" for n, bit in bits.items()
    )
    fields = (
        f"IF(mask & {bit} > 0, profile.`{n}`, NULL) AS `{n}`" for n, bit in bits.items()
    )
    return (
        repartition_for_fanout(
            profiles.withColumn("_hash", xxhash64("profile")), "_hash"
        )
        .withColumn("filled", _count_non_null_attributes(attributes))
        .selectExpr("*", f"explode(array({', '.join(masks)})) AS mask")
        .where(f"mask & ({null_mask}) = 0")
        .selectExpr(
            "*", f"struct({', '.join(fields)}) AS subset", "bit_count(mask) AS shared"
        )
    )


def _count_non_null_attributes(attributes: Sequence[str]) -> Column:
    return expr(" + ".join(f"int(profile.`{name}` IS NOT NULL)" for name in attributes))
