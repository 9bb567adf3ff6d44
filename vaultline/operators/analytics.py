"""Vault analytics over the finished records: balances, flows, prices, depositors, bundles.

Every aggregate here is keyed by something finer than the vault (holder, owner, day, month,
transaction) or is a map-side-combinable aggregate, so a vault holding a third of all events becomes
many small groups, never one task. Per-vault ranking keeps only the top rows of each partition
before the shuffle. Sums over ``decimal(38,0)`` use ``try_sum``: a total beyond 38 digits becomes
null instead of failing the job, and rows whose amount itself is too wide are counted beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.signatures import ZERO_ADDRESS
from vaultline.functions.sums import exact_sum, joined, split_sum
from vaultline.operators.enrich import utc_date


def negated(amount: str) -> Column:
    """``0 - amount`` for a decimal(38,0) column.

    Spark's unary minus on a decimal goes through a 34-digit intermediate and fails on amounts of 35
    to 38 digits; subtraction from zero is exact for every value that fits.
    """
    return F.lit(0).cast("decimal(38,0)") - F.col(amount)


def _by_log(df: DataFrame, address: str) -> DataFrame:
    """Repeats of one log removed: one row per (address, tx_hash, log_index)."""
    return df.dropDuplicates([address, "tx_hash", "log_index"])


FLOW_COLUMNS = ["vault", "dir", "owner", "assets", "shares", "block_number", "log_index", "tx_hash", "ts", "yyyymm"]


def flows(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Deposit and withdrawal rows (records or stored tables) as one frame of vault flows.

    Columns as :func:`vaultline.operators.enrich.vault_flows`, which gives the same frame in one pass
    over decoded logs.
    """
    d = deposits.select(F.lit(1).alias("dir"), *[c for c in FLOW_COLUMNS if c != "dir"])
    w = withdrawals.select(F.lit(-1).alias("dir"), *[c for c in FLOW_COLUMNS if c != "dir"])
    return d.unionByName(w).select(*FLOW_COLUMNS)


def _flows_by_log(flows_: DataFrame) -> DataFrame:
    """Repeats of one log removed from flows: one row per (vault, dir, tx_hash, log_index)."""
    return flows_.dropDuplicates(["vault", "dir", "tx_hash", "log_index"])


def share_balances(transfers: DataFrame) -> DataFrame:
    """Share balance of every (token, holder) from all transfers: received minus sent.

    Each transfer becomes a credit row for its receiver and a debit row for its sender; the zero
    address (mints and burns) is no holder; a transfer to oneself counts once. A value too wide for decimal(38,0) makes the balance
    null and sets ``wide``.
    """
    legs = _balance_legs(transfers)
    agg = legs.groupBy("token", "holder").agg(
        exact_sum("amount").alias("total"),
        F.count_if(F.col("amount").isNull()).alias("wide_rows"),
        F.count_if(~F.col("self_debit")).alias("transfers"),
    )
    wide = F.col("wide_rows") > 0
    return agg.select(
        "token",
        "holder",
        F.when(~wide, F.col("total")).cast("decimal(38,0)").alias("balance"),
        wide.alias("wide"),
        "transfers",
    )


def _balance_legs(transfers: DataFrame, *keep: str) -> DataFrame:
    """Each transfer (repeats of one log removed) as a credit to its receiver and a debit to its
    sender, without the zero address: token, holder, amount, self_debit and the ``keep`` columns."""
    t = _by_log(transfers, "token")
    legs = t.select(
        "token",
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col("to_addr").alias("holder"),
                    F.col("value").alias("amount"),
                    F.lit(False).alias("self_debit"),
                ),
                F.struct(
                    F.col("from_addr").alias("holder"),
                    negated("value").alias("amount"),
                    (F.col("from_addr") == F.col("to_addr")).alias("self_debit"),
                ),
            )
        ),
    ).where(F.col("holder") != ZERO_ADDRESS)
    return legs


def holder_counts(balances: DataFrame) -> DataFrame:
    """Per token: holders with a positive balance, wide holders, supply and the top holder's share."""
    pos = F.col("balance") > 0
    agg = balances.groupBy("token").agg(
        F.count_if(pos).alias("holders"),
        F.count_if("wide").alias("wide_holders"),
        exact_sum(F.when(pos, F.col("balance"))).alias("supply"),
        F.max(F.when(pos, F.col("balance"))).alias("top"),
    )
    # A supply that does not fit is null, never 0.
    supply = F.when(F.col("holders") == 0, F.lit(0).cast("decimal(38,0)")).otherwise(F.col("supply"))
    return agg.select(
        "token",
        "holders",
        "wide_holders",
        supply.cast("decimal(38,0)").alias("supply"),
        F.when(supply > 0, F.col("top").cast("double") / supply.cast("double")).alias("top_share"),
    )


def vault_monthly_flows(flows_: DataFrame) -> DataFrame:
    """Per (vault, yyyymm) of vault flows: deposit and withdrawal counts, assets in and out, net, and
    wide rows."""
    both = _flows_by_log(flows_)

    def total(side):
        amount = F.when(side, F.col("assets"))
        return F.when(F.count(amount) == 0, F.lit(0).cast("decimal(38,0)")).otherwise(exact_sum(amount))

    agg = both.groupBy("vault", "yyyymm").agg(
        F.count_if(F.col("dir") == 1).alias("deposits"),
        F.count_if(F.col("dir") == -1).alias("withdrawals"),
        total(F.col("dir") == 1).alias("assets_in"),
        total(F.col("dir") == -1).alias("assets_out"),
        F.count_if(F.col("assets").isNull()).alias("wide_rows"),
    )
    a_in, a_out = F.col("assets_in"), F.col("assets_out")
    return agg.select(
        "vault",
        "yyyymm",
        "deposits",
        "withdrawals",
        a_in.alias("assets_in"),
        a_out.alias("assets_out"),
        F.try_subtract(a_in, a_out).cast("decimal(38,0)").alias("net"),
        "wide_rows",
    )


def share_price_daily(flows_: DataFrame) -> DataFrame:
    """Per (vault, UTC day) of vault flows: assets per share over the day's events, and at its last
    event."""
    both = _flows_by_log(flows_)
    usable = both.where(
        F.col("assets").isNotNull() & F.col("shares").isNotNull() & (F.col("shares") > 0)
    )
    day = utc_date(F.unix_seconds("ts"))
    ratio = F.col("assets").cast("double") / F.col("shares").cast("double")
    agg = usable.groupBy("vault", day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("assets").cast("double")).alias("sa"),
        F.sum(F.col("shares").cast("double")).alias("ss"),
        F.max_by(ratio, F.struct("block_number", "log_index")).alias("last_price"),
    )
    return agg.select(
        "vault", "day", "events", (F.col("sa") / F.col("ss")).alias("price"), "last_price"
    )


def top_depositors(deposits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest depositors (by total assets) of each vault, ties broken by owner.

    A total that does not fit decimal(38,0) is null but ranked by its size.
    """
    high, low = split_sum("assets")
    per_owner = (
        _by_log(deposits, "vault")
        .where(F.col("assets").isNotNull())
        .groupBy("vault", "owner")
        .agg(high.alias("high"), low.alias("low"), F.count(F.lit(1)).alias("deposits"))
        .withColumn("total", joined(F.col("high"), F.col("low")))
    )
    w = Window.partitionBy("vault").orderBy(F.col("high").desc(), F.col("low").desc(), F.col("owner"))
    ranked = per_owner.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "vault",
        F.col("rank").cast("int").alias("rank"),
        "owner",
        F.col("total").cast("decimal(38,0)").alias("total"),
        "deposits",
    )


def distinct_depositors_approx(deposits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct owners per (vault, yyyymm) with HyperLogLog++ sketches (mergeable, so
    combined map-side); ``rsd`` is the relative standard deviation of the estimate."""
    return deposits.groupBy("vault", "yyyymm").agg(
        F.approx_count_distinct("owner", rsd).alias("owners")
    )


def deposit_size_quantiles_approx(deposits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile deposit per vault (values taken from the data; the
    rank error is at most n / accuracy)."""
    d = _by_log(deposits, "vault").where(F.col("assets").isNotNull())
    q = F.percentile_approx(F.col("assets").cast("double"), [0.5, 0.99], accuracy)
    agg = d.groupBy("vault").agg(F.count(F.lit(1)).alias("deposits"), q.alias("q"))
    return agg.select("vault", "deposits", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def deposits_and_mints(deposits: DataFrame, transfers: DataFrame) -> DataFrame:
    """Deposit records and mints (transfers from the zero address) as one frame.

    Columns: vault, tx_hash, log_index, owner (the deposit's owner or the mint's receiver),
    shares_hex (deposits), mint_hex (mints), is_deposit. The same frame comes in one pass over
    decoded logs from :func:`vaultline.operators.enrich.deposits_and_mints`.
    """
    dep = deposits.select(
        "vault", "tx_hash", "log_index", "owner", "shares_hex",
        F.lit(None).cast("string").alias("mint_hex"), F.lit(True).alias("is_deposit"),
    )
    mints = transfers.where(F.col("from_addr") == ZERO_ADDRESS).select(
        F.col("token").alias("vault"), "tx_hash", "log_index", F.col("to_addr").alias("owner"),
        F.lit(None).cast("string").alias("shares_hex"), F.col("value_hex").alias("mint_hex"),
        F.lit(False).alias("is_deposit"),
    )
    return dep.unionByName(mints)


def deposit_mint_consistency(events: DataFrame) -> DataFrame:
    """Does each deposit's ``shares`` equal the shares minted to its owner in the same transaction?

    ``events``: deposits and mints as :func:`deposits_and_mints` gives them. The mint is the
    transfer from the zero address to the owner, emitted by the vault in the same transaction; with
    several, the last one before the deposit's log, or else the first one after it. An as-of lookup
    stated as a window over (vault, tx_hash, owner): mints and deposits of one transaction are ordered
    by log index and each deposit takes its nearest mint, so no pairs are formed.
    """
    merged = events.dropDuplicates(["vault", "is_deposit", "tx_hash", "log_index"])
    w = Window.partitionBy("vault", "tx_hash", "owner").orderBy("log_index", "is_deposit")
    before = F.last("mint_hex", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("mint_hex", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
    looked = merged.withColumn("minted_hex", F.coalesce(before, after))
    return looked.where("is_deposit").select(
        "vault",
        "tx_hash",
        "log_index",
        "owner",
        "shares_hex",
        "minted_hex",
        F.coalesce(F.col("minted_hex") == F.col("shares_hex"), F.lit(False)).alias("matches"),
    )


def tx_event_bundles(keys: DataFrame) -> DataFrame:
    """One row per (address, tx_hash): counts per kind, the sorted kinds and the first block.

    ``keys``: kind, address, tx_hash, log_index, block_number of event records of all kinds (see
    :func:`vaultline.operators.enrich.record_keys`); repeats of one log count once.
    """
    events = keys.dropDuplicates(["kind", "address", "tx_hash", "log_index"])
    agg = events.groupBy("address", "tx_hash").agg(
        F.min("block_number").alias("block_number"),
        F.count_if(F.col("kind") == "deposit").alias("deposits"),
        F.count_if(F.col("kind") == "withdrawal").alias("withdrawals"),
        F.count_if(F.col("kind") == "transfer").alias("transfers"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )
    return agg


def vault_tvl_daily(flows_: DataFrame, head_ts) -> DataFrame:
    """Assets and shares held by each vault at the end of every UTC day.

    One row per vault and calendar day, from the vault's first event day through the later of the
    chain head's day (``head_ts``, a timestamp column or value) and its last event day, quiet days
    included. Per day: deposit and withdrawal counts, and the net assets and shares that entered
    (deposits minus withdrawals, over rows whose amount fits decimal(38,0)). ``tvl_assets`` and
    ``share_supply`` are the running totals of those nets to the end of the day; ``price`` is
    ``tvl_assets / share_supply`` when the supply is positive; ``wide_rows`` counts the events up to
    the day whose assets or shares were too wide to add. A running total that does not fit
    decimal(38,0), or one that includes a day whose own net did not fit, is null.

    The events are first summed per (vault, day), a key that spreads a busy vault over its days;
    only the daily rows, bounded by the calendar, are ordered per vault: once to fill in the quiet
    days, once for the running totals.
    """
    both = _flows_by_log(flows_).withColumn("day", utc_date(F.unix_seconds("ts")))

    def net(amount: str):
        signed = F.when(F.col("dir") == 1, F.col(amount)).otherwise(negated(amount))
        # null only when the day's total does not fit: a day with no fitting amount nets to zero
        return F.when(F.count(amount) == 0, F.lit(0).cast("decimal(38,0)")).otherwise(exact_sum(signed))

    daily = both.groupBy("vault", "day").agg(
        F.count_if(F.col("dir") == 1).alias("deposits"),
        F.count_if(F.col("dir") == -1).alias("withdrawals"),
        net("assets").alias("net_assets"),
        net("shares").alias("net_shares"),
        F.count_if(F.col("assets").isNull() | F.col("shares").isNull()).alias("wide"),
    )
    head_day = utc_date(F.unix_seconds(head_ts if not isinstance(head_ts, str) else F.col(head_ts)))
    by_day = Window.partitionBy("vault").orderBy("day")
    # each event day also stands for the quiet days up to the vault's next event day (through the
    # head's day after the last one), so the calendar needs no second pass or join
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.greatest("day", head_day))
    spread = daily.withColumn("until", until).select(
        "*", F.posexplode(F.sequence("day", "until", F.expr("INTERVAL 1 DAY"))).alias("offset", "date")
    )
    zero = F.lit(0).cast("decimal(38,0)")
    event_day = F.col("offset") == 0
    dense = spread.select(
        "vault",
        F.col("date").alias("day"),
        F.when(event_day, F.col("deposits")).otherwise(0).alias("deposits"),
        F.when(event_day, F.col("withdrawals")).otherwise(0).alias("withdrawals"),
        F.when(event_day, F.col("net_assets")).otherwise(zero).alias("net_assets"),
        F.when(event_day, F.col("net_shares")).otherwise(zero).alias("net_shares"),
        F.when(event_day, F.col("wide")).otherwise(0).alias("wide"),
    )
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)

    def running(amount: str):
        # a null net is a day whose own total did not fit: no later total is known either
        overflowed = F.sum(F.when(F.col(amount).isNull(), 1).otherwise(0))
        return F.when(overflowed.over(upto) == 0, F.try_sum(amount).over(upto))

    out = dense.select(
        "vault",
        "day",
        "deposits",
        "withdrawals",
        "net_assets",
        "net_shares",
        running("net_assets").cast("decimal(38,0)").alias("tvl_assets"),
        running("net_shares").cast("decimal(38,0)").alias("share_supply"),
        F.sum("wide").over(upto).alias("wide_rows"),
    )
    price = F.when(
        F.col("share_supply") > 0, F.col("tvl_assets").cast("double") / F.col("share_supply").cast("double")
    )
    return out.select(
        "vault",
        "day",
        F.col("deposits").cast("long").alias("deposits"),
        F.col("withdrawals").cast("long").alias("withdrawals"),
        F.col("net_assets").cast("decimal(38,0)").alias("net_assets"),
        F.col("net_shares").cast("decimal(38,0)").alias("net_shares"),
        "tvl_assets",
        "share_supply",
        price.alias("price"),
        F.col("wide_rows").cast("long").alias("wide_rows"),
    )


def depositor_cohorts(deposits: DataFrame) -> DataFrame:
    """Retention of depositors by the month of their first deposit into a vault.

    One row per (vault, cohort month, later or same month with a deposit from the cohort):
    ``cohort_size`` owners made their first deposit in ``cohort_yyyymm``; ``active_owners`` of them
    deposited again in ``yyyymm``; ``retention`` is their ratio and ``months_since`` the distance.

    The months of each (vault, owner) are gathered in one aggregate, bounded by the calendar, so the
    first month needs no second pass or join; a busy vault or a busy owner is combined map-side.
    """
    months = (
        _by_log(deposits, "vault")
        .groupBy("vault", "owner")
        .agg(F.collect_set("yyyymm").alias("months"))
    )
    active = months.select(
        "vault",
        F.array_min("months").alias("cohort_yyyymm"),
        F.explode("months").alias("yyyymm"),
    )
    counts = active.groupBy("vault", "cohort_yyyymm", "yyyymm").agg(
        F.count(F.lit(1)).alias("active_owners")
    )
    cohort = Window.partitionBy("vault", "cohort_yyyymm")
    size = F.max(F.when(F.col("yyyymm") == F.col("cohort_yyyymm"), F.col("active_owners"))).over(cohort)
    c, m = F.col("cohort_yyyymm"), F.col("yyyymm")
    months_since = (F.floor(m / 100) - F.floor(c / 100)) * 12 + (m % 100 - c % 100)
    return counts.select(
        "vault",
        F.col("cohort_yyyymm").cast("int").alias("cohort_yyyymm"),
        F.col("yyyymm").cast("int").alias("yyyymm"),
        months_since.cast("int").alias("months_since"),
        size.cast("long").alias("cohort_size"),
        F.col("active_owners").cast("long").alias("active_owners"),
        (F.col("active_owners") / size).alias("retention"),
    )


def share_supply_reconciliation(moves: DataFrame) -> DataFrame:
    """Per vault and UTC day: do mints and burns of shares match the shares of deposits and
    withdrawals?

    ``moves``: as :func:`vaultline.operators.enrich.share_moves` gives them; repeats of one log count
    once. Sums are over amounts that fit decimal(38,0); ``wide_rows`` counts the others. ``mint_gap``
    = minted - deposited shares and ``burn_gap`` = burned - withdrawn shares (null when a figure
    does not fit); ``balanced`` when both gaps are zero and no amount was too wide.
    """
    m = moves.dropDuplicates(["vault", "kind", "tx_hash", "log_index"])
    zero = F.lit(0).cast("decimal(38,0)")

    def fits(cond):
        # null when the sum of amounts that fit does not itself fit
        return F.when(F.count(F.when(cond, F.col("shares"))) == 0, zero).otherwise(
            exact_sum(F.when(cond, F.col("shares")))
        )

    dep, wd = F.col("kind") == "deposit", F.col("kind") == "withdrawal"
    mint, burn = F.col("is_mint"), F.col("is_burn")
    daily = m.groupBy("vault", utc_date(F.unix_seconds("ts")).alias("day")).agg(
        F.count_if(dep).alias("deposits"),
        F.count_if(wd).alias("withdrawals"),
        F.count_if(mint).alias("mints"),
        F.count_if(burn).alias("burns"),
        fits(dep).alias("deposited_shares"),
        fits(mint).alias("minted_shares"),
        fits(wd).alias("withdrawn_shares"),
        fits(burn).alias("burned_shares"),
        F.count_if(F.col("shares").isNull()).alias("wide_rows"),
    )
    mint_gap = F.try_subtract("minted_shares", "deposited_shares")
    burn_gap = F.try_subtract("burned_shares", "withdrawn_shares")
    out = daily.select(
        "*", mint_gap.cast("decimal(38,0)").alias("mint_gap"), burn_gap.cast("decimal(38,0)").alias("burn_gap")
    )
    return out.select(
        "vault",
        "day",
        *[F.col(c).cast("long").alias(c) for c in ("deposits", "withdrawals", "mints", "burns")],
        *[F.col(c).cast("decimal(38,0)").alias(c) for c in
          ("deposited_shares", "minted_shares", "withdrawn_shares", "burned_shares", "mint_gap", "burn_gap")],
        F.col("wide_rows").cast("long").alias("wide_rows"),
        F.coalesce((F.col("mint_gap") == 0) & (F.col("burn_gap") == 0) & (F.col("wide_rows") == 0), F.lit(False))
        .alias("balanced"),
    )


def holder_balance_history(transfers: DataFrame) -> DataFrame:
    """Each holder's share balance at the end of every UTC day on which a transfer touches it.

    Legs as in :func:`share_balances` are summed per (token, holder, day), a key that spreads a busy
    token over its holders and days; the running balance is then ordered per (token, holder) over
    those daily rows only. ``balance`` is null from the first day a too-wide amount reaches the
    holder (``wide`` true), or where the running total does not fit decimal(38,0). The last row of a
    holder equals its :func:`share_balances` row.
    """
    legs = _balance_legs(transfers, "ts").withColumn("day", utc_date(F.unix_seconds("ts")))
    daily = legs.groupBy("token", "holder", "day").agg(
        F.when(F.count("amount") == 0, F.lit(0).cast("decimal(38,0)"))
        .otherwise(exact_sum("amount"))
        .alias("net_change"),
        F.count_if(F.col("amount").isNull()).alias("wide_rows"),
        F.count_if(~F.col("self_debit")).alias("transfers"),
    )
    upto = Window.partitionBy("token", "holder").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    unknown = F.sum(F.when(F.col("net_change").isNull() | (F.col("wide_rows") > 0), 1).otherwise(0)).over(upto)
    return daily.select(
        "token",
        "holder",
        "day",
        F.col("transfers").cast("long").alias("transfers"),
        F.col("net_change").cast("decimal(38,0)").alias("net_change"),
        F.when(unknown == 0, F.try_sum("net_change").over(upto)).cast("decimal(38,0)").alias("balance"),
        (F.sum("wide_rows").over(upto) > 0).alias("wide"),
    )
