"""User reach (distinct user counts) per product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, hll_sketch_estimate, lit

from tapewright.operators.quantiles import restore_amounts

_GROUP_KEYS = ("level", "product_name", "transaction_date")
# 2**14 HyperLogLog buckets keep the standard error of the distinct user count below 1%.
_SKETCH_BITS = 14
_MEDIAN_ACCURACY = 1_000


def compute_user_reach(transactions: DataFrame) -> DataFrame:
    """Roll up row count, total, distinct users and median amount by product-day, product and overall.

    Row counts and totals are exact. Distinct users and medians are estimated with fixed-size
    sketches, so each task shuffles one small row per group regardless of user cardinality.
    """
    stacked_df = transactions.selectExpr(
        "if(user_id IS NULL, NULL, xxhash64(user_id))",
        "amount_gbp",
        """stack(3, 'product_day', product_name, transaction_date,
                    'product', product_name, NULL,
                    'all', NULL, NULL)""",
    ).toDF("user_hash", "amount_gbp", *_GROUP_KEYS)
    # This placeholder guarantees a grand total row for empty input without affecting any aggregate.
    placeholder_df = transactions.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS level"
    )
    flagged_df = stacked_df.withColumn("is_row", lit(True))
    estimates = (
        flagged_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr("count(is_row) AS row_count"),
            expr("coalesce(sum(amount_gbp), 0) AS total_amount"),
            hll_sketch_estimate(hll_sketch_agg("user_hash", _SKETCH_BITS)).alias(
                "users"
            ),
            expr(
                f"percentile_approx(double(amount_gbp), 0.5, {_MEDIAN_ACCURACY}) AS median_amount"
            ),
        )
    )
    return restore_amounts(
        estimates, "median_amount", stacked_df, "amount_gbp", _GROUP_KEYS
    )
