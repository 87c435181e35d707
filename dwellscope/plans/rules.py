"""Association rule mining over listing features, and rule-based recommendations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    size,
    when,
)

from dwellscope.operators.itemsets import FrequentItemsets, explode_subsets
from dwellscope.operators.joins import join_lookup
from dwellscope.operators.ranking import collect_lowest_ids, top_k
from dwellscope.plans.browsing import browsed
from dwellscope.plans.features import training_features
from dwellscope.sources.tables import Tables
from dwellscope.workspace import materialize, releasing_scratch

MAX_RULE_TOKENS = 3

# Tokens are built from a listing's binned size per room and the count features below.
ROOM_SIZE_TOKEN = "size_per_room_binned_str_"
ROOM_SIZE_BIN_WIDTH = 100
ROOM_SIZE_BINS = 29
COUNT_FEATURES = ("num_baths", "num_beds", "size_sqft", "num_shopping_malls")
_TOKEN_INPUT_COLUMNS = ("listing_id", "size_per_room", *COUNT_FEATURES)


@dataclass(frozen=True)
class RuleThresholds:
    """Lower bounds for a rule: inclusive for support and confidence, exclusive for lift."""

    min_support: float = 0.1
    min_confidence: float = 0.4
    min_lift: float = 0.2


DEFAULT_THRESHOLDS = RuleThresholds()


def tokenize(features: DataFrame) -> DataFrame:
    """Encode each listing's features as ``tokens`` such as ``num_beds_3``, skipping nulls."""
    room_size = col("size_per_room")
    in_bin_range = (room_size > 0) & (room_size <= ROOM_SIZE_BINS * ROOM_SIZE_BIN_WIDTH)
    room_bin = when(in_bin_range, ceil(room_size / ROOM_SIZE_BIN_WIDTH))
    tokens = [concat(lit(ROOM_SIZE_TOKEN), room_bin)]
    tokens += [
        concat(lit(f"{name}_"), _format_integer_part(name)) for name in COUNT_FEATURES
    ]
    return features.select("listing_id", array_compact(array(*tokens)).alias("tokens"))


def _format_integer_part(column_name: str) -> Column:
    value = col(column_name)
    overflow_fallback = when(
        value.isNotNull(), format_string("%.0f", value.cast("double"))
    )
    return coalesce(value.try_cast("long").cast("string"), overflow_fallback)


@dataclass(frozen=True)
class AssociationRuleModel:
    """Association ``rules`` mined from listings, with each listing's ``basket`` of frequent tokens.

    Rule matching depends only on the basket, and baskets have low cardinality, so rules are
    matched once per distinct basket and the results are joined back to the listings.
    """

    rules: DataFrame
    baskets: DataFrame

    @classmethod
    def mine(
        cls, features: DataFrame, thresholds: RuleThresholds = DEFAULT_THRESHOLDS
    ) -> AssociationRuleModel:
        """Mine rules with one or two antecedent tokens and a single consequent."""
        tokens = materialize(tokenize(features))
        frequent = FrequentItemsets.mine(
            tokens, thresholds.min_support, MAX_RULE_TOKENS
        )
        rules = frequent.rules(thresholds.min_confidence).where(
            col("lift") > thresholds.min_lift
        )
        baskets = tokens.select("listing_id", frequent.basket().alias("basket"))
        return cls(materialize(rules), baskets)

    def readable(self) -> DataFrame:
        """Return the rules and their metrics, with the antecedent as a comma-separated string."""
        return self.rules.select(
            array_join("lhs", ",").alias("lhs"),
            "rhs",
            size("lhs").alias("lhs_size"),
            "support",
            "confidence",
            "lift",
            "conviction",
        )

    def triggered(self, views: DataFrame) -> DataFrame:
        """Count, per user and rule, the viewed listings that contain any antecedent token."""
        basket_counts = (
            browsed(views, self.baskets).groupBy("user_id", "basket").count()
        )
        matches = materialize(self._matches())
        return (
            join_lookup(
                basket_counts, matches, ["basket"], "inner", spread_by=["user_id"]
            )
            .groupBy(
                "user_id",
                array_join("lhs", ",").alias("lhs"),
                "rhs",
                "confidence",
                "lift",
            )
            .agg(F.sum("count").alias("matching_listings"))
        )

    def recommend(self, views: DataFrame, k: int) -> DataFrame:
        """For each viewed listing, return the ``k`` lowest-ID listings satisfying a rule it triggers.

        Only rules with two antecedent tokens are used, and a recommended listing must contain
        all three of the rule's tokens.
        """
        itemset_listings = explode_subsets(
            collect_lowest_ids(self.baskets, ["basket"], "listing_id", k),
            MAX_RULE_TOKENS,
        )
        itemset_listings = itemset_listings.select(
            "items", explode("ids").alias("holder_id")
        )
        candidates = (
            self._matches()
            .where(size("items") == MAX_RULE_TOKENS)
            .join(top_k(itemset_listings, ["items"], ["holder_id"], k), "items")
            .select("basket", "holder_id")
            .distinct()
        )
        recommendations = materialize(
            top_k(candidates, ["basket"], ["holder_id"], k, rank="rank")
        )
        viewed = self.baskets.join(
            views.select("listing_id").distinct(), "listing_id", "left_semi"
        )
        return join_lookup(
            viewed, recommendations, ["basket"], "inner", spread_by=["listing_id"]
        ).selectExpr("listing_id AS viewed_id", "rank", "holder_id AS listing_id")

    def _matches(self) -> DataFrame:
        """Join each distinct basket to every rule whose antecedent shares a token with it."""
        basket_tokens = (
            self.baskets.select("basket")
            .distinct()
            .withColumn("token", explode("basket"))
        )
        antecedent_tokens = self.rules.withColumn("token", explode("lhs"))
        return basket_tokens.join(antecedent_tokens, "token").drop("token").distinct()


def listing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priced listing as a transaction of feature tokens."""
    return tokenize(training_features(Tables(spark, data_dir), _TOKEN_INPUT_COLUMNS))


@releasing_scratch
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of up to three tokens with at least 10% support."""
    tokens = listing_tokens(spark, data_dir)
    frequent = FrequentItemsets.mine(
        tokens, DEFAULT_THRESHOLDS.min_support, MAX_RULE_TOKENS
    )
    return frequent.itemsets.select(
        array_join("items", ",").alias("items"),
        size("items").alias("item_count"),
        col("count").alias("listing_count"),
        (col("count") / frequent.transactions).alias("support"),
    )


@releasing_scratch
def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules between listing features, with support, confidence, lift and conviction."""
    return AssociationRuleModel.mine(
        training_features(Tables(spark, data_dir), _TOKEN_INPUT_COLUMNS)
    ).readable()


@releasing_scratch
def matched_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules triggered by each user's views, for explanations and feature suggestions."""
    tables = Tables(spark, data_dir)
    model = AssociationRuleModel.mine(training_features(tables, _TOKEN_INPUT_COLUMNS))
    return model.triggered(tables["listing_views"])
