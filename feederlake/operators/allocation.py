"""First-come, first-served budget allocation that skips requests exceeding the balance.

Each decision depends on all earlier ones, so short queues are processed sequentially. Long queues
are processed in a few rounds of distributed running sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feederlake.operators.conform import union_all
from feederlake.operators.joins import salted_join
from feederlake.operators.ordered import SLICE_COLUMN, running_sum, assign_range_slices
from feederlake.storage.scratch import materialize

SHORT_QUEUE_THRESHOLD = 1000

AMOUNT_TYPE = "decimal(28, 6)"
_MAX_BUDGET_DIGITS = 20


def get_unit_exponent(budget: Column | str) -> Column:
    """Return the power of ten used to scale a finite budget: 0 unless it has too many digits."""
    return F.greatest(F.floor(F.log10(budget)) - _MAX_BUDGET_DIGITS + 1, F.lit(0)).cast(
        "int"
    )


def to_decimal_amount(value: Column | str, unit_exponent: Column) -> Column:
    """Convert a double to a non-negative, six-place decimal in units of ``10 ** unit_exponent``.

    Values that would overflow :data:`AMOUNT_TYPE` are capped. Like the original value, the cap
    exceeds every budget with that unit.
    """
    scaled_value = _shift_decimal_point(F.greatest(value, F.lit(0.0)), -unit_exponent)
    return F.least(scaled_value, F.lit(10.0 ** (_MAX_BUDGET_DIGITS + 1))).cast(
        AMOUNT_TYPE
    )


def amount_as_double(amount: Column | str, unit_exponent: Column) -> Column:
    """Convert a decimal amount back to a double; the inverse of :func:`to_decimal_amount`."""
    return _shift_decimal_point(F.positive(amount).cast("double"), unit_exponent)


def _shift_decimal_point(value: Column, places: Column) -> Column:
    """Shift the decimal point by editing the exponent, as multiplication could alter the digits."""
    mantissa, exponent = (
        F.get(F.split(value.cast("string"), "E"), index) for index in range(2)
    )
    shifted = F.concat_ws(
        "E", mantissa, F.coalesce(exponent.cast("int"), F.lit(0)) + places
    )
    return F.when(places == 0, value).otherwise(shifted.cast("double"))


def allocate_in_order(
    requests: DataFrame,
    budgets: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    short_queue_threshold: int = SHORT_QUEUE_THRESHOLD,
) -> DataFrame:
    """Allocate each budget to its requests, adding ``queue_rank``, ``granted`` and ``remaining``.

    ``requests`` must have an ``amount`` and be unique on ``order``; ``budgets`` must have one
    ``budget`` per key. Both columns must be non-negative and of type :data:`AMOUNT_TYPE`.
    """
    queues = (
        requests.groupBy(*keys)
        .agg(F.count("*").alias("_length"))
        .join(budgets, list(keys))
    )
    joined_df = materialize(
        salted_join(requests, queues, keys, order, "inner"), "queues"
    )
    is_short = F.col("_length") <= short_queue_threshold
    short_df, long_df = (
        joined_df.filter(condition).drop("_length")
        for condition in (is_short, ~is_short)
    )
    allocations = [_allocate_short_queues(short_df, keys, order)]
    if not long_df.isEmpty():
        allocations.append(_allocate_long_queues(long_df, keys, order))
    columns = [*requests.columns, "queue_rank", "granted", "remaining"]
    return union_all(df.select(*columns) for df in allocations)


def _allocate_short_queues(
    requests: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    def append_next_balance(balances: Column, request: Column) -> Column:
        balance = F.element_at(balances, -1)
        next_balance = F.when(
            request["amount"] <= balance, balance - request["amount"]
        ).otherwise(balance)
        return F.array_append(balances, next_balance.cast(AMOUNT_TYPE))

    payload_cols = [
        name for name in requests.columns if name not in (*keys, *order, "budget")
    ]
    queues = requests.groupBy(*keys, "budget").agg(
        F.sort_array(F.collect_list(F.struct(*order, *payload_cols))).alias("request")
    )
    initial_balances = F.array("budget").cast(f"array<{AMOUNT_TYPE}>")
    exploded_df = queues.withColumn(
        "balance", F.aggregate("request", initial_balances, append_next_balance)
    ).select(
        *keys,
        F.posexplode(F.slice(F.arrays_zip("request", "balance"), 1, F.size("request"))),
    )
    return exploded_df.select(*keys, "pos", "col.request.*", "col.balance").selectExpr(
        "*",
        "bigint(pos + 1) AS queue_rank",
        "amount <= balance AS granted",
        f"CAST(IF(granted, balance - amount, balance) AS {AMOUNT_TYPE}) AS remaining",
    )


def _allocate_long_queues(
    requests: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    sliced_df = assign_range_slices(requests, keys, order)
    ranked_df = materialize(
        running_sum(sliced_df, keys, order, F.lit(1), "queue_rank"), "queue-ranks"
    )
    join_keys = [SLICE_COLUMN, *keys, "queue_rank"]
    pending_df = ranked_df.select(*join_keys, "amount", "budget").filter(
        "amount <= budget"
    )
    grants = []
    while True:
        round_df = _run_halving_round(pending_df, keys)
        grants.append(round_df.filter("granted").select(*join_keys, "granted"))
        pending_df = round_df.filter("NOT granted").drop("granted")
        if pending_df.isEmpty():
            break
    allocated_df = ranked_df.join(union_all(grants), join_keys, "left").fillna(
        {"granted": False}
    )
    spent_df = running_sum(
        allocated_df, keys, ["queue_rank"], F.expr("IF(granted, amount, 0)"), "spent"
    )
    return spent_df.withColumn("remaining", F.expr("budget - spent").cast(AMOUNT_TYPE))


def _run_halving_round(pending_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve a prefix of each queue and return its grants plus the later requests that still fit.

    Speculatively grant every request of up to half the budget and reject every larger one. This
    is correct until the first small request that does not fit or large one that does. In either
    case less than half of the budget remains afterwards, so few rounds are needed.
    """
    small_predicate = "2 * amount <= budget"
    speculative_amount = F.expr(f"IF({small_predicate}, amount, 0)")
    speculative_df = running_sum(
        pending_df, keys, ["queue_rank"], speculative_amount, "spent"
    )
    speculative_df = speculative_df.withColumn(
        "balance", F.col("budget") - F.col("spent") + speculative_amount
    )
    speculative_df = materialize(
        speculative_df.withColumn("fits", F.expr("amount <= balance")), "queue-pass"
    )
    next_balance = F.expr("IF(fits, balance - amount, balance)")
    first_mismatches = (
        speculative_df.filter(f"fits != ({small_predicate})")
        .groupBy(*keys)
        .agg(
            F.min("queue_rank").alias("turn"),
            F.min_by(next_balance, "queue_rank").alias("left_over"),
        )
    )
    round_df = (
        salted_join(speculative_df, first_mismatches, keys, ["queue_rank"])
        .withColumn("granted", F.expr("turn IS NULL OR queue_rank <= turn"))
        .filter("IF(granted, fits, amount <= left_over)")
        .withColumn("budget", F.col("left_over").cast(AMOUNT_TYPE))
    )
    return materialize(round_df.select(*pending_df.columns, "granted"), "queue-pass")
