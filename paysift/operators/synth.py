"""Labelled test data at scale: generate payments from a distribution spec, plant
labelled fraud copies in six patterns, and blank values to exercise cleaning.

Every random choice is a hash of (seed, purpose, key), so the output does not
depend on partitioning or on task retries, and sizes are exact: rows are picked
with the exact hash sampler, never with ``sample``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.columns import hash_uniform
from paysift.functions.sampling import hash_rank_flags
from paysift.schemas import RAW_COLUMNS

# Pairs of distant cities used for impossible-travel copies.
DISTANT_CITY_PAIRS = [("Mumbai", "Kolkata"), ("Delhi", "Chennai"), ("Bangalore", "Delhi"),
                      ("Hyderabad", "Kolkata")]
FRAUD_PATTERNS = ["rapid_fire", "late_night_large", "structuring", "new_account_burst", "geo_impossible",
                  "behavior_change"]


# ---------------------------------------------------------------- generation from a spec

@dataclass
class PaymentSpec:
    """Distribution of synthetic payments: category weights and amount log-normals per type."""
    rows: int
    users: int
    merchants: int
    start: str
    days: int
    banks: dict[str, float] = field(default_factory=dict)
    handles: dict[str, str] = field(default_factory=dict)
    types: dict[str, float] = field(default_factory=dict)
    statuses: dict[str, float] = field(default_factory=dict)
    devices: dict[str, float] = field(default_factory=dict)
    cities: dict[str, float] = field(default_factory=dict)
    categories: dict[str, float] = field(default_factory=dict)
    hours: dict[int, float] = field(default_factory=dict)
    amount_params: dict[str, tuple[float, float, float]] = field(default_factory=dict)


def _weights(df: DataFrame, c: str) -> dict:
    rows = df.where(F.col(c).isNotNull()).groupBy(c).count().collect()
    total = sum(r["count"] for r in rows) or 1
    return {r[c]: r["count"] / total for r in sorted(rows, key=lambda r: str(r[c]))}


def spec_from_payments(payments: DataFrame, scale: float = 1.0) -> PaymentSpec:
    """Fit a spec to a payment table (category shares, per-type log-normal amounts),
    scaled to `scale` times its size.  Each statistic is one small aggregate."""
    pos = payments.where(F.col("amount") > 0)
    s = payments.agg(F.count("*").alias("n"), F.count_distinct("sender_upi_id").alias("u"),
                     F.count_distinct("receiver_upi_id").alias("r"),
                     F.min(F.to_date("timestamp")).alias("d0"), F.max(F.to_date("timestamp")).alias("d1")).first()
    amounts = {r.transaction_type: (float(r.mu), float(r.sd or 0.5), float(r.cap))
               for r in pos.where(F.col("transaction_type").isNotNull()).groupBy("transaction_type")
               .agg(F.avg(F.log("amount")).alias("mu"), F.stddev_samp(F.log("amount")).alias("sd"),
                    F.max("amount").alias("cap")).collect()}
    handle_rows = (payments.select("sender_bank", F.substring_index("sender_upi_id", "@", -1).alias("h"))
                   .groupBy("sender_bank", "h").count()
                   .withColumn("_r", F.row_number().over(Window.partitionBy("sender_bank")
                                                         .orderBy(F.desc("count"), "h")))
                   .where("_r = 1").collect())
    days = (s.d1 - s.d0).days + 1 if s.d0 else 366
    return PaymentSpec(
        rows=max(1, int(s.n * scale)), users=max(1, int(s.u * scale)), merchants=max(1, int(s.r * scale) // 4),
        start=str(s.d0 or "2024-01-01"), days=days,
        banks=_weights(payments, "sender_bank"), handles={r.sender_bank: r.h for r in handle_rows},
        types=_weights(payments, "transaction_type"), statuses=_weights(payments, "status"),
        devices=_weights(payments, "device_os"), cities=_weights(payments, "city"),
        categories=_weights(payments, "merchant_category"),
        hours=_weights(payments.select(F.hour("timestamp").alias("hour")), "hour"),
        amount_params=amounts)


def _pick(u: F.Column, weights: dict) -> F.Column:
    """Weighted choice by cumulative thresholds of a uniform u."""
    items = list(weights.items())
    if not items:
        return F.lit(None)
    acc, expr = 0.0, None
    for value, w in items[:-1]:
        acc += w
        expr = (F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value)))
    last = F.lit(items[-1][0])
    return last if expr is None else expr.otherwise(last)


def synth_accounts(spark: SparkSession, spec: PaymentSpec, seed: int = 42) -> DataFrame:
    """Users and merchants with a weighted bank and home city, and an address each."""
    users = spark.range(spec.users).select(F.col("id").alias("acct"), F.lit(False).alias("merchant"))
    merchants = spark.range(spec.merchants).select((F.col("id") + spec.users).alias("acct"),
                                                   F.lit(True).alias("merchant"))
    a = users.unionByName(merchants)
    bank = _pick(hash_uniform("acct", "bank", seed), spec.banks)
    city = _pick(hash_uniform("acct", "city", seed), spec.cities)
    handles = F.create_map(*[x for kv in spec.handles.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) \
        if spec.handles else None
    handle = F.coalesce(F.element_at(handles, F.col("bank")), F.lit("upi")) if handles is not None else F.lit("upi")
    name = F.concat(F.when(F.col("merchant"), F.lit("shop")).otherwise(F.lit("user")),
                    F.col("acct").cast("string"))
    return (a.withColumns({"bank": bank, "home_city": city})
            .withColumn("upi_id", F.concat(name, F.lit("@"), handle)))


def accounts_like(cleaned: DataFrame, users: int = 50_000, merchants: int = 8_000, seed: int = 42) -> DataFrame:
    """Made-up users and merchants whose banks and home cities are spread as among real accounts.

    Every sender counts once, with the bank and city of its earliest payment; a
    user's bank and city are drawn independently.  A merchant has no home city,
    and any receiving bank is equally likely.  The same seed gives the same table.
    """
    spark = cleaned.sparkSession
    senders = cleaned.groupBy("sender_upi_id").agg(
        F.min_by(F.struct("sender_bank", "city"), F.struct("timestamp", "transaction_id")).alias("s")).select("s.*")
    receiving = _weights(cleaned.select("receiver_bank").distinct(), "receiver_bank")

    def made(kind: str, n: int, cycle: int, banks: dict, cities: dict) -> DataFrame:
        key = F.concat(F.lit(f"{kind}:"), F.col("id").cast("string"))
        name = F.translate(F.substring(F.md5(F.concat(F.lit(f"{seed}:name:"), key)), 1, 7), "0123456789", "ghijklmnop")
        return (spark.range(n).select(F.lit(kind).alias("kind"), F.col("id").alias("account_no"), name.alias("name"),
                                      _pick(hash_uniform(key, "bank", seed), banks).cast("string").alias("bank"),
                                      _pick(hash_uniform(key, "city", seed), cities).cast("string").alias("home_city"))
                .withColumn("upi_id", F.concat("name", (F.col("account_no") % cycle).cast("string"), F.lit("@"),
                                               F.lower(F.regexp_replace("bank", "[^A-Za-z]", "")))))

    both = made("user", users, 10_000, _weights(senders, "sender_bank"), _weights(senders, "city")).union(
        made("merchant", merchants, 1_000, receiving, {}))
    return both.select("kind", "account_no", "upi_id", "bank", "home_city")


def synth_transactions(spark: SparkSession, spec: PaymentSpec, seed: int = 42) -> DataFrame:
    """`spec.rows` unlabelled payments: uniform sender and day, weighted hour, type,
    status and device; P2P pays a user, other types a merchant; capped log-normal
    amounts (Box-Muller on two hash uniforms); 5% draw a city other than home."""
    accts = synth_accounts(spark, spec, seed)
    t = spark.range(spec.rows).withColumnRenamed("id", "row")

    def u(p: str) -> F.Column:
        return hash_uniform("row", p, seed)

    ttype = _pick(u("type"), spec.types)
    d = t.withColumns({
        "sender_acct": F.floor(u("sender") * spec.users).cast("long"),
        "transaction_type": ttype,
    }).withColumn("receiver_acct", F.when(
        F.col("transaction_type") == "P2P", F.floor(u("receiver") * spec.users))
        .otherwise(spec.users + F.floor(u("receiver") * spec.merchants)).cast("long"))
    day = F.floor(u("day") * spec.days).cast("int")
    ts = F.make_timestamp_ntz(
        F.year(F.date_add(F.lit(spec.start).cast("date"), day)),
        F.month(F.date_add(F.lit(spec.start).cast("date"), day)),
        F.dayofmonth(F.date_add(F.lit(spec.start).cast("date"), day)),
        _pick(u("hour"), spec.hours).cast("int"), F.floor(u("minute") * 60).cast("int"),
        F.floor(u("second") * 60).cast("int").cast("decimal(16,6)"))
    z = F.sqrt(-2.0 * F.log(F.greatest(u("amt1"), F.lit(1e-12)))) * F.cos(2 * math.pi * u("amt2"))
    mu = F.create_map(*[x for k, (m, s, c) in spec.amount_params.items() for x in (F.lit(k), F.lit(m))])
    sd = F.create_map(*[x for k, (m, s, c) in spec.amount_params.items() for x in (F.lit(k), F.lit(s))])
    cap = F.create_map(*[x for k, (m, s, c) in spec.amount_params.items() for x in (F.lit(k), F.lit(c))])
    raw_amt = F.exp(F.coalesce(F.element_at(mu, F.col("transaction_type")), F.lit(6.0))
                    + F.coalesce(F.element_at(sd, F.col("transaction_type")), F.lit(1.0)) * z)
    amt = F.least(F.greatest(raw_amt, F.lit(1.0)),
                  F.coalesce(F.element_at(cap, F.col("transaction_type")), F.lit(1e6)))
    d = d.withColumns({
        "timestamp": ts, "amount": F.round(amt, 2),
        "status": _pick(u("status"), spec.statuses), "device_os": _pick(u("device"), spec.devices),
        "merchant_category": F.when(F.col("transaction_type") != "P2P", _pick(u("category"), spec.categories)),
        "_move": u("move") < 0.05, "_moved_city": _pick(u("city"), spec.cities),
    })
    s = accts.select(F.col("acct").alias("sender_acct"), F.col("upi_id").alias("sender_upi_id"),
                     F.col("bank").alias("sender_bank"), "home_city")
    r = accts.select(F.col("acct").alias("receiver_acct"), F.col("upi_id").alias("receiver_upi_id"),
                     F.col("bank").alias("_rbank"))
    out = (d.join(s, "sender_acct").join(r, "receiver_acct")
           .withColumns({
               "receiver_bank": F.when(F.col("transaction_type") == "P2P", F.col("_rbank"))
               .otherwise(_pick(u("rbank"), {b: 1.0 / max(1, len(spec.banks)) for b in spec.banks})),
               "city": F.when(F.col("_move"), F.col("_moved_city")).otherwise(F.col("home_city")),
               "is_fraud": F.lit(0), "fraud_type": F.lit(None).cast("string"),
               "transaction_id": F.concat(F.lit("SYN"), F.col("row").cast("string")),
           }))
    return out.select(*RAW_COLUMNS)


# ---------------------------------------------------------------- fraud injection

def _pick_rows(df: DataFrame, size: int, seed: int, purpose: str) -> DataFrame:
    flagged = hash_rank_flags(df, "transaction_id", size, seed=seed, purpose=purpose)
    return flagged.where("_picked").drop("_picked")


def _uniform_between(key: F.Column, purpose: str, lo: float, hi: float, seed: int) -> F.Column:
    return F.lit(lo) + hash_uniform(key, purpose, seed) * F.lit(hi - lo)


def fraud_pattern_copies(clean: DataFrame, num_fraud: int | None = None, seed: int = 42,
                         n: int | None = None) -> DataFrame:
    """Labelled altered copies of chosen rows in six patterns (exact counts)."""
    n = clean.count() if n is None else n
    num_fraud = math.floor(0.025 * n) if num_fraud is None else num_fraud
    m = num_fraud // 6
    base = clean.select(*RAW_COLUMNS)
    key = F.concat_ws(":", F.col("transaction_id"), F.col("_j").cast("string"))
    parts = []

    def label(df: DataFrame, name: str) -> DataFrame:
        return df.withColumns({"is_fraud": F.lit(1), "fraud_type": F.lit(name)})

    # bursts of ten copies 5 to 120 s after a seed row
    seeds = _pick_rows(base, m // 10, seed, "rapid_fire")
    rf = seeds.withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(10))))
    rf = rf.withColumns({
        "timestamp": F.timestamp_add("SECOND", F.floor(_uniform_between(key, "rf_gap", 5, 121, seed)).cast("int"),
                                     F.col("timestamp")),
        "amount": F.round(_uniform_between(key, "rf_amt", 500, 5000, seed), 2)})
    parts.append(label(rf.drop("_j"), "rapid_fire"))

    # large payments moved to 01:00-04:59 of the same date
    ln = _pick_rows(base, m, seed, "late_night_large").withColumn("_j", F.lit(0))
    ln = ln.withColumns({
        "timestamp": F.make_timestamp_ntz(
            F.year("timestamp"), F.month("timestamp"), F.dayofmonth("timestamp"),
            (F.lit(1) + F.floor(hash_uniform(key, "ln_hour", seed) * 4)).cast("int"),
            F.floor(hash_uniform(key, "ln_min", seed) * 60).cast("int"),
            F.second("timestamp").cast("decimal(16,6)")),
        "amount": F.round(_uniform_between(key, "ln_amt", 15000, 95000, seed), 2)})
    parts.append(label(ln.drop("_j"), "late_night_large"))

    # amounts just under the 10,000 reporting threshold
    st = _pick_rows(base, 5 * (m // 5), seed, "structuring").withColumn("_j", F.lit(0))
    st = st.withColumn("amount", F.round(_uniform_between(key, "st_amt", 9000, 9999, seed), 2))
    parts.append(label(st.drop("_j"), "structuring"))

    # new accounts sending fifty payments within a day
    n_new = m // 50
    if n_new > 0:
        templates = _pick_rows(base, n_new, seed, "new_account_burst")
        templates = templates.withColumn("_acct", F.substring(F.md5(F.concat(
            F.lit(f"{seed}:new_account:"), F.col("transaction_id"))), 1, 12))
        nb = templates.withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(50))))
        akey = F.col("_acct")
        start = F.make_timestamp_ntz(F.lit(2024), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
        day0 = (F.lit(30) + F.floor(hash_uniform(akey, "nab_day", seed) * 271)).cast("int")
        nb = nb.withColumns({
            "sender_upi_id": F.concat(F.lit("newacct"), akey, F.lit("@"),
                                      F.substring_index("sender_upi_id", "@", -1)),
            "timestamp": F.timestamp_add("MINUTE", F.floor(hash_uniform(key, "nab_min", seed) * 1440).cast("int"),
                                         F.timestamp_add("DAY", day0, start)),
            "amount": F.round(_uniform_between(key, "nab_amt", 100, 8000, seed), 2)})
        parts.append(label(nb.drop("_j", "_acct"), "new_account_burst"))

    # pairs of copies minutes apart in distant cities
    geo = _pick_rows(base, m, seed, "geo_impossible").withColumn("_j", F.lit(0))
    pair = F.floor(hash_uniform(key, "geo_pair", seed) * len(DISTANT_CITY_PAIRS)).cast("int")
    first = F.element_at(F.array(*[F.lit(a) for a, _ in DISTANT_CITY_PAIRS]), pair + 1)
    second = F.element_at(F.array(*[F.lit(b) for _, b in DISTANT_CITY_PAIRS]), pair + 1)
    gap = (F.lit(2) + F.floor(hash_uniform(key, "geo_gap", seed) * 7)).cast("int")
    geo = geo.withColumn("_pair", F.array(
        F.struct(F.col("timestamp").alias("t"), first.alias("c")),
        F.struct(F.timestamp_add("MINUTE", gap, F.col("timestamp")).alias("t"), second.alias("c"))))
    geo = geo.select("*", F.explode("_pair").alias("_p")).withColumns(
        {"timestamp": F.col("_p.t"), "city": F.col("_p.c")}).drop("_pair", "_p")
    parts.append(label(geo.drop("_j"), "geo_impossible"))

    # sudden very large payments
    bc = _pick_rows(base, m, seed, "behavior_change").withColumn("_j", F.lit(0))
    bc = bc.withColumn("amount", F.round(_uniform_between(key, "bc_amt", 40000, 95000, seed), 2))
    parts.append(label(bc.drop("_j"), "behavior_change"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RAW_COLUMNS)


def rekey_by_time(df: DataFrame, prefix: str = "UPI") -> DataFrame:
    """Order all rows by time and set transaction_id = prefix + yyyyMMdd + 0-based position
    (at least 6 digits).

    Rows are numbered within their minute, and each minute starts at the number of
    rows before it, a prefix sum over one count for each minute.  Nothing depends
    on how the rows are partitioned, so a recomputed task gives the same numbers.
    """
    minute = F.coalesce(F.date_format("timestamp", "yyyy-MM-dd HH:mm"), F.lit(""))
    order = [F.col(c) for c in ("timestamp", "transaction_id", "sender_upi_id", "amount", "fraud_type")]
    d = df.withColumn("_minute", minute)
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = (d.groupBy("_minute").agg(F.count("*").alias("_n"))
              .select("_minute", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_minute").orderBy(*order, F.xxhash64(*df.columns)))
    return (d.withColumn("_place", within).join(starts, "_minute")
            .withColumn("transaction_id", F.concat(F.lit(prefix), F.date_format("timestamp", "yyyyMMdd"),
                                                   F.format_string("%06d", F.col("_start") + F.col("_place") - 1)))
            .drop("_minute", "_place", "_start"))


def inject_fraud_patterns(clean: DataFrame, num_fraud: int | None = None, seed: int = 42) -> DataFrame:
    """Append the six patterns' labelled copies to the rows and renumber every ID by time."""
    copies = fraud_pattern_copies(clean, num_fraud, seed)
    return rekey_by_time(clean.select(*RAW_COLUMNS).unionByName(copies)).select(*RAW_COLUMNS)


def inject_nulls(clean: DataFrame, rate: float = 0.015, seed: int = 42, n: int | None = None) -> DataFrame:
    """Blank exactly floor(n*rate) categories, a third as many devices and a fifth as many cities."""
    n = clean.count() if n is None else n
    q = math.floor(n * rate)
    d = clean
    for col, size in [("merchant_category", q), ("device_os", q // 3), ("city", q // 5)]:
        d = hash_rank_flags(d, "transaction_id", size, seed=seed, purpose=f"null_{col}",
                            eligible=F.col(col).isNotNull(), out="_blank")
        d = d.withColumn(col, F.when(F.col("_blank"), F.lit(None).cast("string")).otherwise(F.col(col))) \
            .drop("_blank")
    return d
