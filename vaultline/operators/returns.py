"""What vaults and their holders earn: yearly yields, gains of withdrawals, and shares of rewards.

The two jobs on single holders order the events of one (vault, holder) pair. A pair with very many events
is one sorted task, which spills to disk; nothing is gathered in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.sums import UNIT, number, pair, pair_minus, running_pair, split_sum
from vaultline.operators.analytics import _balance_legs, _flows_by_log
from vaultline.operators.enrich import utc_date

BASE_DAYS = 30


def vault_yields(prices: DataFrame, base_days: int = BASE_DAYS) -> DataFrame:
    """Growth of the share price (see ``share_price_daily``) since the latest day at least ``base_days``
    earlier, and the same growth over a year. Days without such a base give no row; a base price of 0
    gives nulls."""
    day = F.unix_date("day")
    earlier = Window.partitionBy("vault").orderBy(day).rangeBetween(Window.unboundedPreceding, -base_days)
    based = prices.select("vault", "day", "last_price", F.last(F.struct("day", "last_price")).over(earlier).alias("base"))
    growth = F.when(F.col("base.last_price") != 0, F.col("last_price") / F.col("base.last_price"))
    return based.where("base IS NOT NULL").select(
        "vault",
        "day",
        F.col("base.day").alias("base_day"),
        growth.alias("growth"),
        F.pow(growth, 365 / F.datediff("day", "base.day")).alias("yearly_growth"),
    )


def withdrawal_gains(flows: DataFrame) -> DataFrame:
    """Each withdrawal matched to the deposits whose shares it takes, the owner's oldest first.

    ``flows``: deposits and withdrawals as from ``vault_flows``. One row per withdrawal and deposit, and
    one without a deposit for shares that exceed what was open. Flows without shares, or with amounts over
    38 digits, are left out.

    The owner's deposited shares are laid on a line, and so are the shares taken from them. Both tile
    their line without holes, so each piece between two neighbouring starts has one deposit and one withdrawal.
    """
    usable = _flows_by_log(flows).where("assets IS NOT NULL AND shares > 0")
    zero = F.lit(0).cast("decimal(38,0)")
    origin = pair(zero, zero)
    owner = Window.partitionBy("vault", "owner")
    in_order = owner.orderBy("block_number", "log_index", "tx_hash", "dir")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    is_deposit = F.col("dir") == 1

    totals = usable.select(
        "*",
        running_pair(F.when(is_deposit, F.col("shares")).otherwise(zero), so_far).alias("deposited"),
        running_pair(F.when(is_deposit, zero).otherwise(F.col("shares")), so_far).alias("withdrawn"),
    )
    # What withdrawals ever asked for beyond the open deposits was not taken, then or later.
    excess = F.max(F.greatest(pair_minus(F.col("withdrawn"), F.col("deposited")), origin)).over(so_far)
    taken = totals.withColumn("excess", excess).withColumn("taken", pair_minus(F.col("withdrawn"), F.col("excess")))
    taken = taken.withColumn("taken_before", F.coalesce(F.lag("taken").over(in_order), origin))
    unmatched = (F.col("shares") - number(pair_minus(F.col("taken"), F.col("taken_before")))).cast("decimal(38,0)")
    event = ["tx_hash", "log_index", "assets", "shares", "ts"]
    points = taken.select(
        "vault",
        "owner",
        F.when(is_deposit, pair_minus(F.col("deposited"), pair(zero, F.col("shares"))))
        .when(F.col("taken") > F.col("taken_before"), F.col("taken_before")).alias("start"),
        F.when(is_deposit, F.struct(*event, F.col("deposited").alias("end"))).alias("deposit"),
        F.when(~is_deposit & (F.col("taken") > F.col("taken_before")), F.struct(*event, F.col("taken").alias("end")))
        .alias("withdrawal"),
        F.when(~is_deposit & (unmatched > 0), F.struct(*event, unmatched.alias("unmatched"))).alias("beyond"),
    )
    line = owner.orderBy("start")
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    pieces = points.select(
        "vault",
        "owner",
        "start",
        "beyond",
        F.last("deposit", ignorenulls=True).over(upto).alias("deposit"),
        F.last("withdrawal", ignorenulls=True).over(upto).alias("withdrawal"),
        F.lead("start").over(line).alias("next"),
    )
    length = number(pair_minus(F.least("next", "deposit.end", "withdrawal.end"), F.col("start")))
    matched = F.when(
        F.col("deposit").isNotNull() & F.col("withdrawal").isNotNull() & (length > 0),
        F.struct(F.struct(*[f"withdrawal.{c}" for c in event]).alias("w"),
                 F.struct(*[f"deposit.{c}" for c in event]).alias("d"), length.alias("n")),
    )
    alone = F.when(
        F.col("beyond").isNotNull(),
        F.struct(F.struct(*[f"beyond.{c}" for c in event]).alias("w"),
                 F.lit(None).alias("d"), F.col("beyond.unmatched").alias("n")),
    )
    rows = pieces.select("vault", "owner", F.explode(F.array_compact(F.array(matched, alone))).alias("m"))

    def part_of(side: str) -> Column:
        whole = F.col(f"m.{side}.shares").cast("double")
        return F.col(f"m.{side}.assets").cast("double") * F.col("m.n").cast("double") / whole

    return rows.select(
        "vault",
        "owner",
        F.col("m.w.tx_hash").alias("withdrawal_tx"),
        F.col("m.w.log_index").alias("withdrawal_log_index"),
        F.col("m.d.tx_hash").alias("deposit_tx"),
        F.col("m.d.log_index").alias("deposit_log_index"),
        F.col("m.n").alias("shares"),
        part_of("w").alias("proceeds"),
        part_of("d").alias("cost"),
        (F.unix_seconds("m.w.ts") - F.unix_seconds("m.d.ts")).alias("held_seconds"),
    )


def reward_shares(transfers: DataFrame, head_ts: Column) -> DataFrame:
    """Each holder's part of a vault's rewards per UTC month: shares held times seconds, up to ``head_ts``.

    ``transfers``: share transfers as from ``transfer_records``. Holders with an amount over 38 digits are
    left out of that vault, balances below zero count as 0, and the zero address holds nothing.
    """
    high, low = split_sum("amount")
    changes = _balance_legs(transfers, "ts").groupBy("token", "holder", "ts").agg(
        high.alias("high"), low.alias("low"), F.max(F.col("amount").isNull()).alias("wide")
    )
    holder = Window.partitionBy("token", "holder")
    in_order = holder.orderBy("ts")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    total = pair(F.sum("high").over(so_far), F.sum("low").over(so_far))
    # beyond 38 digits the balance is put together in floating point
    about = total["high"].cast("double") * float(UNIT) + total["low"].cast("double")
    balances = changes.select(
        "token",
        "holder",
        F.coalesce(number(total).cast("double"), about).alias("balance"),
        F.unix_seconds("ts").alias("since"),
        F.unix_seconds(F.least(F.lead("ts").over(in_order), head_ts)).alias("until"),
        F.max("wide").over(holder).alias("wide"),
    ).where("NOT wide AND balance > 0 AND since < until")

    def month(seconds: str) -> Column:
        return F.trunc(utc_date(seconds), "month").cast("date")

    by_month = balances.select(
        "*", F.explode(F.sequence(month("since"), month("until"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    first = F.unix_date("month").cast("long") * 86400
    after = F.unix_date(F.add_months("month", 1)).cast("long") * 86400
    seconds = F.least("until", after) - F.greatest("since", first)
    held = (
        by_month.where(seconds > 0)
        .groupBy("token", "holder", (F.year("month") * 100 + F.month("month")).cast("int").alias("yyyymm"))
        .agg(F.sum(F.col("balance") * seconds).alias("share_seconds"))
    )
    totals = held.groupBy("token", "yyyymm").agg(F.sum("share_seconds").alias("total"))
    return held.join(totals, ["token", "yyyymm"]).select(
        "token", "holder", "yyyymm", "share_seconds", (F.col("share_seconds") / F.col("total")).alias("part")
    )
