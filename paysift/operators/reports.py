"""Reporting aggregates behind the workbook and the dashboard.

They return numbers, not formatted text.  ``dataset_summary`` reads raw rows,
the market ones read the market tables, and the rest read processed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import round_half_away
from paysift.functions.quantiles import exact_percentile


def _fraud():
    return F.col("is_fraud") == 1


def _median_row(df: DataFrame, column: str = "amount", name: str = "median_amount") -> DataFrame:
    """The exact median as a one-row frame, found by distributed order statistics
    (a mean of the two middle values for an even count)."""
    m = exact_percentile(df, column, 0.5)
    return df.sparkSession.createDataFrame([(m,)], f"{name} double")


def _distinct_row(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Exact distinct counts in their own aggregate, so the rewrite for distinct
    aggregation does not also expand the other aggregates."""
    return df.agg(*[F.count_distinct(c).alias(alias) for c, alias in cols.items()])


def dataset_summary(raw: DataFrame) -> DataFrame:
    """Headline figures of the raw table: size, fraud, time range, distinct accounts, amounts."""
    base = raw.agg(
        F.count("*").alias("total_transactions"),
        F.sum("is_fraud").cast("long").alias("total_fraud"),
        F.min("timestamp").alias("first_txn"),
        F.max("timestamp").alias("last_txn"),
        F.avg("amount").alias("avg_amount"),
        F.sum("amount").alias("total_value"),
    )
    s = (base.crossJoin(_distinct_row(raw, {"sender_upi_id": "unique_senders",
                                              "receiver_upi_id": "unique_receivers"}))
         .crossJoin(_median_row(raw)))
    return s.select(
        "total_transactions", "total_fraud",
        round_half_away(F.try_divide(F.lit(100.0) * F.col("total_fraud"), F.col("total_transactions")), 2)
        .alias("fraud_rate"),
        "first_txn", "last_txn", "unique_senders", "unique_receivers",
        round_half_away("avg_amount", 2).alias("avg_amount"),
        round_half_away("median_amount", 2).alias("median_amount"),
        round_half_away("total_value", 2).alias("total_value"),
    )


def executive_summary(processed: DataFrame) -> DataFrame:
    """Workbook summary: volume, value, labelled fraud, senders and date range (unrounded)."""
    base = processed.agg(
        F.count("*").alias("total_transactions"),
        F.sum("amount").alias("total_value"),
        F.avg("amount").alias("avg_amount"),
        F.count_if(_fraud()).alias("fraud_count"),
        F.sum(F.when(_fraud(), F.col("amount"))).alias("fraud_value"),
        F.to_date(F.min("timestamp")).alias("first_date"),
        F.to_date(F.max("timestamp")).alias("last_date"),
    )
    s = (base.crossJoin(_distinct_row(processed, {"sender_upi_id": "unique_senders"}))
         .crossJoin(_median_row(processed)))
    return s.select("total_transactions", "total_value", "avg_amount", "median_amount", "fraud_count",
                    F.try_divide(F.lit(100.0) * F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate_pct"),
                    "fraud_value", "unique_senders", "first_date", "last_date")


def fraud_listing(processed: DataFrame, n: int = 500) -> DataFrame:
    """The largest labelled-fraud payments (a true top n over all fraud rows)."""
    return (processed.where(_fraud())
            .select("transaction_id", "timestamp", "sender_upi_id", "amount", "fraud_type", "city",
                    "transaction_type")
            .orderBy(F.desc("amount"), "transaction_id")
            .limit(n))


def bank_performance(processed: DataFrame) -> DataFrame:
    """Volume, value, fraud and failure per sender bank; rates as fractions, busiest first."""
    return (processed.where(F.col("sender_bank").isNotNull())
            .groupBy("sender_bank")
            .agg(F.count("*").alias("total_txns"),
                 F.sum("amount").alias("total_value"),
                 F.avg("amount").alias("avg_amount"),
                 F.count_if(_fraud()).alias("fraud_count"),
                 F.count_if(F.col("status") == "FAILED").alias("fail_count"))
            .select("sender_bank", "total_txns",
                    round_half_away("total_value", 4).alias("total_value"),
                    round_half_away("avg_amount", 4).alias("avg_amount"),
                    "fraud_count", "fail_count",
                    round_half_away(F.col("fraud_count") / F.col("total_txns"), 4).alias("fraud_rate"),
                    round_half_away(F.col("fail_count") / F.col("total_txns"), 4).alias("fail_rate"))
            .orderBy(F.desc("total_txns"), "sender_bank"))


def overview_kpis(processed: DataFrame) -> DataFrame:
    """Count, value in crore, fraud percent, mean amount and fraud value in lakh."""
    return processed.agg(
        F.count("*").alias("total_transactions"),
        (F.sum("amount") / F.lit(1e7)).alias("total_value_crore"),
        F.try_divide(F.lit(100.0) * F.count_if(_fraud()), F.count("*")).alias("fraud_pct"),
        F.avg("amount").alias("avg_amount"),
        (F.coalesce(F.sum(F.when(_fraud(), F.col("amount"))), F.lit(0.0)) / F.lit(1e5)).alias("fraud_value_lakh"),
    )


def daily_trend(processed: DataFrame) -> DataFrame:
    """Count and value per date over all statuses."""
    return (processed.groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("total_value"))
            .orderBy("date"))


def transaction_mix(processed: DataFrame) -> DataFrame:
    """Count and share per transaction type; the share uses a window over the small result."""
    counts = processed.groupBy("transaction_type").agg(F.count("*").alias("txn_count"))
    total = processed.agg(F.count("*").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .select("transaction_type", "txn_count", (F.col("txn_count") / F.col("_n")).alias("share"))
            .orderBy(F.desc("txn_count"), F.asc_nulls_first("transaction_type")))


def weekday_hour_heatmap(processed: DataFrame) -> DataFrame:
    """Weekday x hour count matrix, 0 where empty, one row per weekday present."""
    base =processed.select(F.weekday("timestamp").alias("day_of_week"), F.hour("timestamp").alias("_h"))
    wide = base.groupBy("day_of_week").pivot("_h", list(range(24))).count()
    out = wide.select(
        "day_of_week",
        F.element_at(F.array(*[F.lit(d) for d in
                               ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
                                "Sunday"]]), F.col("day_of_week") + 1).alias("day_name"),
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"hour_{h}") for h in range(24)])
    return out.orderBy("day_of_week")


def fraud_kpis(flagged: DataFrame) -> DataFrame:
    """Labelled fraud count, total and mean amount, and ensemble-flagged rows."""
    ens = (F.count_if(F.col("ensemble_flag") == 1) if "ensemble_flag" in flagged.columns
           else F.lit(None).cast("long"))
    return flagged.agg(
        F.count_if(_fraud()).alias("fraud_count"),
        F.sum(F.when(_fraud(), F.col("amount"))).alias("fraud_total"),
        F.avg(F.when(_fraud(), F.col("amount"))).alias("fraud_avg"),
        ens.alias("ensemble_flagged"),
    )


def fraud_pattern_counts(processed: DataFrame) -> DataFrame:
    """Fraud rows per pattern with a display label ('rapid_fire' -> 'Rapid Fire')."""
    return (processed.where(_fraud() & F.col("fraud_type").isNotNull())
            .groupBy("fraud_type").agg(F.count("*").alias("count"))
            .select("fraud_type", F.initcap(F.translate("fraud_type", "_", " ")).alias("pattern"), "count")
            .orderBy(F.desc("count"), "fraud_type"))


def hourly_fraud_rate(processed: DataFrame) -> DataFrame:
    """Per hour: rows, fraud rows and unrounded fraud percent."""
    return (processed.groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.count("*").alias("txn_count"), F.count_if(_fraud()).alias("fraud_count"))
            .withColumn("fraud_pct", F.lit(100.0) * F.col("fraud_count") / F.col("txn_count"))
            .orderBy("hour"))


def top_suspicious_accounts(processed: DataFrame, n: int = 15) -> DataFrame:
    """Senders with the most labelled fraud payments."""
    return (processed.where(_fraud())
            .groupBy("sender_upi_id")
            .agg(F.count("*").alias("fraud_count"), F.sum("amount").alias("fraud_total"),
                 F.avg("amount").alias("fraud_avg"))
            .orderBy(F.desc("fraud_count"), F.asc_nulls_first("sender_upi_id"))
            .limit(n))


def bank_market_share(processed: DataFrame, n: int = 10) -> DataFrame:
    """Sender banks with the most payments."""
    return (processed.where(F.col("sender_bank").isNotNull())
            .groupBy("sender_bank").agg(F.count("*").alias("txn_count"))
            .orderBy(F.desc("txn_count"), "sender_bank")
            .limit(n))


def bank_fraud_rate(processed: DataFrame) -> DataFrame:
    """Fraud percent per bank over rows with a status, lowest first."""
    return (processed.where(F.col("sender_bank").isNotNull())
            .groupBy("sender_bank")
            .agg(F.sum("is_fraud").alias("_f"), F.count("status").alias("_n"))
            .select("sender_bank",
                    round_half_away(F.try_divide(F.lit(100.0) * F.col("_f"), F.col("_n")), 2).alias("fraud_pct"))
            .orderBy(F.asc_nulls_last("fraud_pct"), "sender_bank"))


def city_summary(processed: DataFrame) -> DataFrame:
    """Per city other than 'Unknown': count, value, fraud count and percent."""
    return (processed.where(F.col("city") != "Unknown")
            .groupBy("city")
            .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("total_value"),
                 F.count_if(_fraud()).alias("fraud_count"))
            .withColumn("fraud_pct",
                        round_half_away(F.lit(100.0) * F.col("fraud_count") / F.col("txn_count"), 2))
            .orderBy(F.desc("txn_count"), "city"))


def amount_percentile_rank(processed: DataFrame, candidates: list[float] | DataFrame | None = None) -> DataFrame:
    """Percent of rows strictly below each candidate amount, with overall and fraud means.

    A short list of candidates is one pass: a conditional count per candidate
    inside a single aggregate.  A table of candidates (column `candidate`) is
    ranked with a distributed prefix count instead, so it may be as large as
    the payments themselves.
    """
    if isinstance(candidates, DataFrame):
        from paysift.functions.quantiles import counts_below
        stats = processed.agg(F.count("*").alias("_n"), F.avg("amount").alias("overall_avg"),
                              F.avg(F.when(_fraud(), F.col("amount"))).alias("fraud_avg"))
        ranked = counts_below(processed, "amount", candidates.select(
            F.col("candidate").cast("double").alias("candidate")).distinct(), "candidate")
        return (ranked.crossJoin(F.broadcast(stats))
                .select("candidate", F.try_divide(F.lit(100.0) * F.coalesce(F.col("below"), F.lit(0)),
                                                  F.col("_n")).alias("pct_below"), "overall_avg", "fraud_avg"))
    cands = sorted({float(c) for c in (candidates or [500.0, 5000.0, 9500.0, 50000.0])})
    aggs = [F.count("*").alias("_n"), F.avg("amount").alias("overall_avg"),
            F.avg(F.when(_fraud(), F.col("amount"))).alias("fraud_avg")]
    aggs += [F.count_if(F.col("amount") < F.lit(c)).alias(f"_b{i}") for i, c in enumerate(cands)]
    s = processed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("candidate"), F.col(f"_b{i}").alias("below"))
                     for i, c in enumerate(cands)])
    return (s.select(F.explode(rows).alias("r"), "_n", "overall_avg", "fraud_avg")
            .select(F.col("r.candidate").alias("candidate"),
                    F.try_divide(F.lit(100.0) * F.col("r.below"), F.col("_n")).alias("pct_below"),
                    "overall_avg", "fraud_avg")
            .orderBy("candidate"))


def amount_histogram(processed: DataFrame, width: float = 1000.0, upper: float = 50000.0) -> DataFrame:
    """Histogram of amounts per label, clipped to [0, upper], bins of `width`; the top edge is in the last bin."""
    nbins = int(upper // width)
    a = F.col("amount")
    clipped = F.when(a.isNull(), None).when(a < 0, 0.0).when(a > upper, upper).otherwise(a)
    b = F.least(F.floor(clipped / F.lit(width)) + 1, F.lit(nbins)).cast("int")
    return (processed.where(F.col("is_fraud").isNotNull() & a.isNotNull())
            .groupBy("is_fraud", b.alias("bin")).agg(F.count("*").alias("count"))
            .select("is_fraud", "bin", ((F.col("bin") - 1) * F.lit(width)).cast("double").alias("bin_start"),
                    "count")
            .orderBy("is_fraud", "bin"))


def slice_summary(processed: DataFrame, city: str | None = None, sender_bank: str | None = None) -> DataFrame:
    """Rows, fraud rows and fraud percent of a dashboard slice (exact-match filters)."""
    d = processed
    if city is not None:
        d = d.where(F.col("city") == city)
    if sender_bank is not None:
        d = d.where(F.col("sender_bank") == sender_bank)
    return (d.agg(F.count("*").alias("txn_count"), F.count_if(_fraud()).alias("fraud_count"))
            .withColumn("fraud_pct", F.try_divide(F.lit(100.0) * F.col("fraud_count"), F.col("txn_count"))))


def facet_values(processed: DataFrame) -> DataFrame:
    """Distinct (city, sender_bank) pairs with the first and last date of all rows."""
    pairs = (processed.where(F.col("city").isNotNull() & F.col("sender_bank").isNotNull())
             .select("city", "sender_bank").distinct())
    rng = processed.agg(F.to_date(F.min("timestamp")).alias("first_date"),
                        F.to_date(F.max("timestamp")).alias("last_date"))
    return pairs.crossJoin(F.broadcast(rng)).orderBy("city", "sender_bank")


def search_transactions(processed: DataFrame, pattern: str | None = None, start=None, end=None,
                        label: str = "all", preview: int = 500) -> DataFrame:
    """Regex on sender (case ignored), inclusive date range and label; a sorted preview
    with the total match count on every row."""
    d = processed
    if pattern:
        d = d.where(F.col("sender_upi_id").rlike("(?i)" + pattern))
    day = F.to_date("timestamp")
    if start is not None:
        d = d.where(day >= F.to_date(F.lit(str(start))))
    if end is not None:
        d = d.where(day <= F.to_date(F.lit(str(end))))
    if label == "fraud":
        d = d.where(F.col("is_fraud") == 1)
    elif label == "normal":
        d = d.where(F.col("is_fraud") == 0)
    cols = ["transaction_id", "timestamp", "sender_upi_id", "receiver_upi_id", "amount", "transaction_type",
            "merchant_category", "status", "city", "is_fraud", "fraud_type"]
    n = d.agg(F.count("*").alias("match_count"))
    top = d.select(*cols).orderBy("sender_upi_id", "timestamp", "transaction_id").limit(preview)
    return top.crossJoin(F.broadcast(n)).orderBy("sender_upi_id", "timestamp", "transaction_id")


def lookup_transactions(processed: DataFrame, ids: list[str] | DataFrame) -> DataFrame:
    """Processed rows for the requested IDs; unknown IDs give nothing, repeats give one row."""
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias("transaction_id")).distinct()
        return processed.join(keys, "transaction_id", "left_semi")
    return processed.where(F.col("transaction_id").isin(list(dict.fromkeys(ids))))


def market_monthly_series(market: DataFrame) -> DataFrame:
    """Monthly volume and value in calendar order, labelled 'Apr 2023'."""
    return (market.select(F.concat_ws(" ", "month", F.col("year").cast("string")).alias("label"),
                          "year", "month_num", "volume_millions", "value_crores")
            .orderBy("year", "month_num"))


def market_kpis(market: DataFrame) -> DataFrame:
    """Peak volume and its earliest month, peak value, and the 2024 mean ticket size."""
    label = F.concat_ws(" ", "month", F.col("year").cast("string"))
    key = F.struct(F.col("volume_millions"), -F.col("year"), -F.col("month_num"))
    return market.agg(
        F.max("volume_millions").alias("peak_volume"),
        F.max_by(label, key).alias("peak_month"),
        F.max("value_crores").alias("peak_value"),
        F.avg(F.when(F.col("year") == 2024, F.col("avg_ticket_size_rs"))).alias("avg_ticket_2024"),
    )


def annual_fraud_series(annual: DataFrame, processed: DataFrame) -> DataFrame:
    """Reported fraud per fiscal year, beside the payment data's own fraud percent."""
    pct = processed.agg(round_half_away(F.try_divide(F.lit(100.0) * F.count_if(_fraud()), F.count("*")), 2)
                        .alias("dataset_fraud_pct"))
    return (annual.select("fiscal_year", "total_fraud_cases", "total_fraud_amount_crores")
            .crossJoin(F.broadcast(pct))
            .orderBy("fiscal_year"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB)
# Over views `payments`, `market_monthly` and `annual_fraud`; `processed` is the processed stage.

def _with_processed(body: str) -> str:
    from paysift.operators.features import PROCESSED_CTE_SQL
    return f"WITH {PROCESSED_CTE_SQL}\n{body}"


def _r(x: str, places: int = 2) -> str:
    scale = 10 ** places
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale})"


DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS total_transactions, sum(is_fraud) AS total_fraud,
       {_r('100.0 * sum(is_fraud) / count(*)')} AS fraud_rate, min(timestamp) AS first_txn,
       max(timestamp) AS last_txn, count(DISTINCT sender_upi_id) AS unique_senders,
       count(DISTINCT receiver_upi_id) AS unique_receivers, {_r('avg(amount)')} AS avg_amount,
       {_r('median(amount)')} AS median_amount, {_r('sum(amount)')} AS total_value
FROM payments"""

EXECUTIVE_SUMMARY_SQL = _with_processed("""
SELECT count(*) AS total_transactions, sum(amount) AS total_value, avg(amount) AS avg_amount,
       median(amount) AS median_amount, count_if(is_fraud = 1) AS fraud_count,
       100.0 * count_if(is_fraud = 1) / count(*) AS fraud_rate_pct,
       sum(CASE WHEN is_fraud = 1 THEN amount END) AS fraud_value, count(DISTINCT sender_upi_id) AS unique_senders,
       CAST(min(timestamp) AS DATE) AS first_date, CAST(max(timestamp) AS DATE) AS last_date
FROM processed""")

FRAUD_LISTING_SQL = _with_processed("""
SELECT transaction_id, timestamp, sender_upi_id, amount, fraud_type, city, transaction_type
FROM processed WHERE is_fraud = 1 ORDER BY amount DESC, transaction_id LIMIT 500""")

BANK_PERFORMANCE_SQL = _with_processed(f"""
SELECT sender_bank, count(*) AS total_txns, {_r('sum(amount)', 4)} AS total_value,
       {_r('avg(amount)', 4)} AS avg_amount, count_if(is_fraud = 1) AS fraud_count,
       count_if(status = 'FAILED') AS fail_count, {_r('count_if(is_fraud = 1) / count(*)', 4)} AS fraud_rate,
       {_r("count_if(status = 'FAILED') / count(*)", 4)} AS fail_rate
FROM processed WHERE sender_bank IS NOT NULL GROUP BY 1 ORDER BY total_txns DESC, sender_bank""")

OVERVIEW_KPIS_SQL = _with_processed("""
SELECT count(*) AS total_transactions, sum(amount) / 1e7 AS total_value_crore,
       100.0 * count_if(is_fraud = 1) / count(*) AS fraud_pct, avg(amount) AS avg_amount,
       coalesce(sum(CASE WHEN is_fraud = 1 THEN amount END), 0) / 1e5 AS fraud_value_lakh
FROM processed""")

DAILY_TREND_SQL = _with_processed("""
SELECT CAST(timestamp AS DATE) AS date, count(*) AS txn_count, sum(amount) AS total_value
FROM processed GROUP BY 1 ORDER BY 1""")

TRANSACTION_MIX_SQL = _with_processed("""
SELECT transaction_type, count(*) AS txn_count, count(*) / (SELECT count(*) FROM processed) AS share
FROM processed GROUP BY 1 ORDER BY txn_count DESC, transaction_type NULLS FIRST""")

WEEKDAY_HOUR_HEATMAP_SQL = _with_processed(
    "SELECT isodow(timestamp) - 1 AS day_of_week, dayname(timestamp) AS day_name, "
    + ", ".join(f"count_if(hour(timestamp) = {h}) AS hour_{h}" for h in range(24))
    + " FROM processed GROUP BY 1, 2 ORDER BY 1")

FRAUD_PATTERN_COUNTS_SQL = _with_processed("""
SELECT fraud_type, array_to_string(list_transform(string_split(fraud_type, '_'),
         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') AS pattern, count(*) AS count
FROM processed WHERE is_fraud = 1 AND fraud_type IS NOT NULL GROUP BY 1 ORDER BY count DESC, fraud_type""")

HOURLY_FRAUD_RATE_SQL = _with_processed("""
SELECT hour(timestamp) AS hour, count(*) AS txn_count, count_if(is_fraud = 1) AS fraud_count,
       100.0 * count_if(is_fraud = 1) / count(*) AS fraud_pct
FROM processed GROUP BY 1 ORDER BY 1""")

TOP_SUSPICIOUS_ACCOUNTS_SQL = _with_processed("""
SELECT sender_upi_id, count(*) AS fraud_count, sum(amount) AS fraud_total, avg(amount) AS fraud_avg
FROM processed WHERE is_fraud = 1 GROUP BY 1 ORDER BY fraud_count DESC, sender_upi_id NULLS FIRST LIMIT 15""")

BANK_MARKET_SHARE_SQL = _with_processed("""
SELECT sender_bank, count(*) AS txn_count FROM processed WHERE sender_bank IS NOT NULL
GROUP BY 1 ORDER BY txn_count DESC, sender_bank LIMIT 10""")

BANK_FRAUD_RATE_SQL = _with_processed(f"""
SELECT sender_bank, {_r('100.0 * sum(is_fraud) / nullif(count(status), 0)')} AS fraud_pct
FROM processed WHERE sender_bank IS NOT NULL GROUP BY 1 ORDER BY fraud_pct NULLS LAST, sender_bank""")

CITY_SUMMARY_SQL = _with_processed(f"""
SELECT city, count(*) AS txn_count, sum(amount) AS total_value, count_if(is_fraud = 1) AS fraud_count,
       {_r('100.0 * count_if(is_fraud = 1) / count(*)')} AS fraud_pct
FROM processed WHERE city <> 'Unknown' GROUP BY 1 ORDER BY txn_count DESC, city""")

AMOUNT_PERCENTILE_RANK_SQL = _with_processed("""
SELECT c.candidate, 100.0 * (SELECT count_if(amount < c.candidate) FROM processed) / (SELECT count(*) FROM processed)
         AS pct_below,
       (SELECT avg(amount) FROM processed) AS overall_avg,
       (SELECT avg(CASE WHEN is_fraud = 1 THEN amount END) FROM processed) AS fraud_avg
FROM (VALUES (500.0), (5000.0), (9500.0), (50000.0)) AS c(candidate) ORDER BY 1""")

AMOUNT_HISTOGRAM_SQL = _with_processed("""
SELECT is_fraud, bin, (bin - 1) * 1000.0 AS bin_start, count(*) AS count FROM (
  SELECT is_fraud, CAST(least(floor(least(greatest(amount, 0), 50000) / 1000) + 1, 50) AS INTEGER) AS bin
  FROM processed WHERE is_fraud IS NOT NULL AND amount IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2""")

SLICE_SUMMARY_SQL = _with_processed("""
SELECT count(*) AS txn_count, count_if(is_fraud = 1) AS fraud_count,
       100.0 * count_if(is_fraud = 1) / nullif(count(*), 0) AS fraud_pct FROM processed""")

FACET_VALUES_SQL = _with_processed("""
SELECT p.city, p.sender_bank, r.first_date, r.last_date
FROM (SELECT DISTINCT city, sender_bank FROM processed WHERE city IS NOT NULL AND sender_bank IS NOT NULL) p,
     (SELECT CAST(min(timestamp) AS DATE) AS first_date, CAST(max(timestamp) AS DATE) AS last_date
      FROM processed) r
ORDER BY p.city, p.sender_bank""")

SEARCH_TRANSACTIONS_SQL = _with_processed("""
SELECT transaction_id, timestamp, sender_upi_id, receiver_upi_id, amount, transaction_type, merchant_category,
       status, city, is_fraud, fraud_type, (SELECT count(*) FROM processed) AS match_count
FROM processed ORDER BY sender_upi_id, timestamp, transaction_id LIMIT 500""")

LOOKUP_TRANSACTIONS_SQL = _with_processed("""
SELECT * FROM processed WHERE transaction_id IN (SELECT transaction_id FROM payments)""")

MARKET_MONTHLY_SERIES_SQL = """
SELECT month || ' ' || CAST(year AS VARCHAR) AS label, year, month_num, volume_millions, value_crores
FROM market_monthly ORDER BY year, month_num"""

MARKET_KPIS_SQL = """
SELECT max(volume_millions) AS peak_volume,
       (SELECT month || ' ' || CAST(year AS VARCHAR) FROM market_monthly
        ORDER BY volume_millions DESC, year, month_num LIMIT 1) AS peak_month,
       max(value_crores) AS peak_value, avg(CASE WHEN year = 2024 THEN avg_ticket_size_rs END) AS avg_ticket_2024
FROM market_monthly"""

ANNUAL_FRAUD_SERIES_SQL = _with_processed(f"""
SELECT fiscal_year, total_fraud_cases, total_fraud_amount_crores,
       (SELECT {_r('100.0 * count_if(is_fraud = 1) / count(*)')} FROM processed) AS dataset_fraud_pct
FROM annual_fraud ORDER BY fiscal_year""")
