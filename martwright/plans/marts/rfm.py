"""The RFM mart: customers scored from 1 to 5 for recency, frequency and monetary value.

Scores are assigned by percent rank quintile. Ties share the lowest rank, and a rank on a quintile
boundary gets the higher score. Ranking all customers would require three global sorts. Since each
score changes at only four values, those cut points are computed exactly and every customer is
compared against them instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    datediff,
    greatest,
    lit,
    stack,
    unix_date,
    when,
)

from martwright.functions.money import cents_to_amount_checked, to_cents
from martwright.functions.segments import SCORES, rfm_code, segment
from martwright.functions.statuses import is_delivered
from martwright.functions.times import truncate_to_day
from martwright.operators.joins import with_summary
from martwright.operators.ordered import (
    GROUP_SIZE_COL,
    nulls_last_key,
    compute_order_statistics,
    quantile_position,
    with_percent_ranks,
)
from martwright.plans.marts.facts import stamped
from martwright.sources.lake import Lake
from martwright.sources.schemas import conform_to_schema
from martwright.sources.scratch import materialize
from martwright.sources.tables import Location, Tables

MAX_SCORE = 5
MEASURES = ("recency_days", "frequency", "monetary")
RFM_COLUMNS = {
    "user_id": "bigint",
    "email": "string",
    "full_name": "string",
    "analysis_date": "date",
    "last_order_at": "timestamp_ntz",
    "recency_days": "int",
    "frequency": "int",
    "monetary": "decimal(14,2)",
    **dict.fromkeys(SCORES, "smallint"),
    "rfm_code": "string",
    "segment": "string",
}

type CutPoints = Callable[[DataFrame, Sequence[str]], DataFrame]


def compute_customer_totals(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate delivered orders into ``last_order_at``, ``frequency`` and ``monetary`` per user.

    Unknown users are included, and orders with a null ``user_id`` are grouped as one customer.
    ``orders`` may be a streaming DataFrame.
    """
    delivered_orders = orders.filter(is_delivered())
    return delivered_orders.groupBy(*by, "user_id").agg(
        F.max("created_at").alias("last_order_at"),
        count("*").cast("int").alias("frequency"),
        cents_to_amount_checked(
            F.sum(to_cents("total_amount")), "a customer's spend"
        ).alias("monetary"),
    )


def with_recency(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``analysis_date`` (the day after the latest order) and ``recency_days`` as of that date.

    Deriving the date from the data rather than the system clock keeps refreshes deterministic.
    """
    latest_order_date = truncate_to_day(F.max("last_order_at"))
    analysis_dates = totals.groupBy(*by).agg(
        date_add(latest_order_date, 1).alias("analysis_date")
    )
    totals_with_date = with_summary(totals, analysis_dates, by, spread_by=["user_id"])
    return totals_with_date.withColumn(
        "recency_days", datediff("analysis_date", truncate_to_day("last_order_at"))
    )


def rank_keys() -> dict[str, Column]:
    """Return an integer sort key for each score, ascending by its measure with nulls last."""
    return {
        "r_score": nulls_last_key(-unix_date(truncate_to_day("last_order_at"))),
        "f_score": nulls_last_key("frequency"),
        "m_score": nulls_last_key(to_cents("monetary")),
    }


def exact_cut_points(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``<score>_cuts`` per group: the four rank keys above which each score changes."""
    stacked_keys = stack(
        lit(3),
        *[expr for score, key in rank_keys().items() for expr in (lit(score), key)],
    )
    measures = totals.select(*by, stacked_keys.alias("score", "key"))

    rank_denominator = col(GROUP_SIZE_COL) - 1
    positions = {}
    for quintile in range(1, MAX_SCORE):
        last_at_or_below_boundary = (
            call_function("div", rank_denominator * quintile, lit(MAX_SCORE)) + 1
        )
        last_below_boundary = greatest(
            quantile_position(quintile, MAX_SCORE, rank_denominator), lit(1)
        )
        positions[f"cut_{quintile}"] = when(
            col("score") == "r_score", last_at_or_below_boundary
        ).otherwise(last_below_boundary)

    cuts = compute_order_statistics(measures, [*by, "score"], "key", positions)

    def build_cuts_array(score: str) -> Column:
        return array(
            *[F.max(when(col("score") == score, col(cut))) for cut in positions]
        )

    return cuts.groupBy(*by).agg(
        *[build_cuts_array(score).alias(f"{score}_cuts") for score in SCORES]
    )


def score_customers(
    totals: DataFrame, by: Sequence[str] = (), cut_points: CutPoints = exact_cut_points
) -> DataFrame:
    """Add recency, the three scores, ``rfm_code`` and ``segment``, within non-null ``by`` groups.

    ``totals`` is read several times, so it should be materialized first.
    """
    totals_with_cuts = with_summary(
        with_recency(totals, by), cut_points(totals, by), by, ["user_id"]
    )
    score_exprs = {}
    for score, key in rank_keys().items():
        cuts = col(f"{score}_cuts")
        cuts_exceeded = sum(
            (key > cuts[index]).cast("int") for index in range(MAX_SCORE - 1)
        )
        score_exprs[score] = (
            MAX_SCORE - cuts_exceeded if score == "r_score" else 1 + cuts_exceeded
        ).cast("smallint")
    scored_df = totals_with_cuts.withColumns(score_exprs).drop(
        *[f"{score}_cuts" for score in SCORES]
    )
    return scored_df.withColumns({"rfm_code": rfm_code(), "segment": segment()})


def filter_known_customers(scored_df: DataFrame, tables: Tables) -> DataFrame:
    """Keep customers in the users table. Apply after scoring, as unknown users affect the ranks."""
    return scored_df.join(tables.users.select("user_id"), "user_id")


def segment_customers(tables: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Segment known customers from ``orders`` (default: all orders), without contact details."""
    totals = materialize(
        compute_customer_totals(tables.orders if orders is None else orders)
    )
    return filter_known_customers(score_customers(totals), tables)


def build_rfm_customers(tables: Tables) -> DataFrame:
    """Build the RFM mart by joining customer scores to user details."""
    scored_df = score_customers(materialize(compute_customer_totals(tables.orders)))
    users = tables.users.select("user_id", "email", "full_name")
    return conform_to_schema(scored_df.join(users, "user_id"), RFM_COLUMNS)


def mart_rfm_customers(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Overwrite ``mart.rfm_customers`` with each customer's scores and segment, and return it."""
    mart = stamped(build_rfm_customers(Tables(spark, source)))
    return Lake(spark, target).table("mart.rfm_customers").replace(mart)


def rfm_percent_ranks(spark: SparkSession, source: Location) -> DataFrame:
    """Return RFM measures and exact percent ranks to identify customers near a score boundary.

    Unknown users and the null ``user_id`` group are included because they affect the other ranks.
    """
    totals = materialize(compute_customer_totals(Tables(spark, source).orders))
    sort_keys = dict(
        zip(("recency_rank", "frequency_rank", "monetary_rank"), rank_keys().values())
    )
    ranked_df = with_percent_ranks(with_recency(totals), sort_keys, spread_by="user_id")
    return ranked_df.select("user_id", "analysis_date", *MEASURES, *sort_keys)
