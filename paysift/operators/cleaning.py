"""Profiling and cleaning of raw payments.

The cleaning order matters and follows the processed-stage definition:
deduplicate, keep positive amounts, fill categories, impute the device,
fill city and label, then normalise addresses and city spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import round_half_away, ustrip
from paysift.schemas import RAW_COLUMNS
from paysift.sources.store import materialize

#: Hashes of repeated IDs, 8 bytes each, that every task may hold.
BROADCAST_IDS = 2_000_000


def quality_profile(raw: DataFrame) -> DataFrame:
    """Row count, repeated IDs, per-column nulls, non-positive amounts, amount range.

    One pass: a single aggregate with a null count per column, then unpivoted
    into (metric, column_name, value) rows.  Columns without nulls get no rows.
    """
    cols = raw.columns
    aggs = [F.count("*").alias("rows"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
            F.count_if(F.col("amount") < 0).alias("negative_amounts"),
            F.count_if(F.col("amount") == 0).alias("zero_amounts"),
            F.min("amount").alias("amount_min"),
            F.max("amount").alias("amount_max")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in cols]
    s = raw.agg(*aggs)
    rows = F.col("rows").cast("double")
    entries = [
        F.struct(F.lit("rows").alias("metric"), F.lit(None).cast("string").alias("column_name"),
                 rows.alias("value")),
        F.struct(F.lit("duplicate_ids"), F.lit(None).cast("string"),
                 (F.col("rows") - F.col("distinct_ids")).cast("double")),
    ]
    for c in cols:
        nc = F.col(f"null__{c}")
        entries.append(F.when(nc > 0, F.struct(F.lit("null_count"), F.lit(c), nc.cast("double"))))
        entries.append(F.when(nc > 0, F.struct(F.lit("null_pct"), F.lit(c),
                                               round_half_away(F.lit(100.0) * nc / rows, 2))))
    entries += [
        F.struct(F.lit("negative_amounts"), F.lit(None).cast("string"),
                 F.col("negative_amounts").cast("double")),
        F.struct(F.lit("zero_amounts"), F.lit(None).cast("string"), F.col("zero_amounts").cast("double")),
        F.struct(F.lit("amount_min"), F.lit(None).cast("string"), F.col("amount_min").cast("double")),
        F.struct(F.lit("amount_max"), F.lit(None).cast("string"), F.col("amount_max").cast("double")),
    ]
    named = [e.cast("struct<metric:string,column_name:string,value:double>") for e in entries]
    return (s.select(F.explode(F.array_compact(F.array(*named))).alias("m"))
            .select("m.metric", "m.column_name", "m.value"))


def _earliest(raw: DataFrame, id_col: str) -> DataFrame:
    """The smallest row of each ID by struct order: field by field with nulls first.

    The minimum is taken partially in every input split before the shuffle, so an ID on
    a large share of the rows (retries, exact repeats) never lands whole on one task.
    """
    order = [c for c in raw.columns if c != id_col]
    packed = F.min(F.struct(*[F.col(c) for c in order])).alias("_r")
    return (raw.groupBy(id_col).agg(packed)
            .select(id_col, *[F.col(f"_r.{c}").alias(c) for c in order])
            .select(*raw.columns))


def dedup_transactions(raw: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """One row per transaction ID: the earliest, ties broken by the other columns.

    Most IDs stand on one row.  A count by hash finds the others, and only their rows are
    sorted and shuffled whole; all other rows stay where they are read.  With more than
    BROADCAST_IDS repeated IDs, all rows are grouped and stored, so that later passes over
    the result do not group them again.
    """
    hashed = F.xxhash64(id_col).alias("_h")
    repeated = materialize(raw.groupBy(hashed).agg(F.count("*").alias("_n")).where("_n > 1").select("_h"), "repeated_ids")
    if repeated.count() > BROADCAST_IDS:
        return materialize(_earliest(raw, id_col), "deduplicated")
    rows = raw.select("*", hashed)
    again = rows.join(F.broadcast(repeated), "_h", "left_semi").drop("_h")
    once = rows.join(F.broadcast(repeated), "_h", "left_anti").drop("_h")
    return once.unionByName(materialize(_earliest(again, id_col), "repeated_transactions"))


def positive_amounts(df: DataFrame) -> DataFrame:
    """Keep rows with amount > 0; null amounts drop out too."""
    return df.where(F.col("amount") > 0)


def fill_merchant_category(df: DataFrame) -> DataFrame:
    """Null category becomes 'Unknown' unless the type is P2P (a null type is not P2P)."""
    is_p2p = F.col("transaction_type").eqNullSafe(F.lit("P2P"))
    return df.withColumn("merchant_category",
                         F.when(F.col("merchant_category").isNull() & ~is_p2p, F.lit("Unknown"))
                         .otherwise(F.col("merchant_category")))


def mode_value(df: DataFrame, column: str = "device_os"):
    """The most frequent non-null value of a column (the smallest on ties)."""
    return df.agg(F.mode(column, deterministic=True)).first()[0]


def impute_mode(df: DataFrame, column: str = "device_os", value=None) -> DataFrame:
    """Null values become the most frequent non-null value (the smallest on ties).

    With `value` given (computed once by the caller) this is a plain map;
    otherwise the mode is one row, joined back as a broadcast scalar.
    """
    if value is not None:
        return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
    m = df.agg(F.mode(column, deterministic=True).alias("_mode"))
    return (df.crossJoin(F.broadcast(m))
            .withColumn(column, F.coalesce(F.col(column), F.col("_mode")))
            .drop("_mode"))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null city becomes 'Unknown'; null is_fraud becomes 0."""
    return df.withColumns({
        "city": F.coalesce(F.col("city"), F.lit("Unknown")),
        "is_fraud": F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int"),
    })


def normalize_strings(df: DataFrame) -> DataFrame:
    """Lower-case and strip both addresses; strip city but keep its case."""
    return df.withColumns({
        "sender_upi_id": F.lower(ustrip("sender_upi_id")),
        "receiver_upi_id": F.lower(ustrip("receiver_upi_id")),
        "city": ustrip("city"),
    })


def kept_transactions(raw: DataFrame) -> DataFrame:
    """Steps 1 and 2 of cleaning: one row per ID, then positive amounts only."""
    return raw.select(*RAW_COLUMNS).transform(dedup_transactions).transform(positive_amounts)


def finish_cleaning(kept: DataFrame, device_mode=None) -> DataFrame:
    """Steps 3 to 6 of cleaning over the kept rows (all row-local maps once the mode is known)."""
    return (kept.transform(fill_merchant_category)
            .transform(lambda d: impute_mode(d, "device_os", device_mode))
            .transform(fill_defaults)
            .transform(normalize_strings)
            .select(*RAW_COLUMNS))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Dedup, positive amounts, fill categories, impute device, defaults, normalise."""
    return finish_cleaning(kept_transactions(raw))


def cleaning_report_from_counts(spark, input_rows: int, distinct_ids: int, output_rows: int) -> DataFrame:
    """The cleaning report from counts already known (input rows, distinct IDs, cleaned rows)."""
    return spark.createDataFrame(
        [(input_rows, input_rows - distinct_ids, distinct_ids - output_rows, output_rows)],
        "input_rows bigint, dropped_repeated_ids bigint, dropped_non_positive_amounts bigint, output_rows bigint")


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows dropped by deduplication and by the positive-amount filter, in one pass
    over the deduplicated rows."""
    deduped = dedup_transactions(raw.select(*RAW_COLUMNS))
    s = deduped.agg(F.count("*").alias("after_dedup"),
                    F.count_if(F.col("amount") > 0).alias("after_amount"))
    total = raw.agg(F.count("*").alias("input_rows"))
    return (total.crossJoin(s)
            .select("input_rows",
                    (F.col("input_rows") - F.col("after_dedup")).alias("dropped_repeated_ids"),
                    (F.col("after_dedup") - F.col("after_amount")).alias("dropped_non_positive_amounts"),
                    F.col("after_amount").alias("output_rows")))


# ---------------------------------------------------------------- cross-check SQL (DuckDB, view `payments`)

# Unicode white space for stripping: POSIX space plus the other White_Space code points.
WHITESPACE_CLASS_SQL = (r"[[:space:]\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
                        r"\x{205F}\x{3000}]")

_ORDER = ", ".join(f"{c} NULLS FIRST" for c in RAW_COLUMNS[1:])

DEDUP_TRANSACTIONS_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)} FROM payments
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {_ORDER}) = 1"""

CLEANED_CTE_SQL = f"""
dedup AS ({DEDUP_TRANSACTIONS_SQL}),
kept AS (SELECT * FROM dedup WHERE amount > 0),
device_mode AS (SELECT device_os AS m FROM kept WHERE device_os IS NOT NULL
                GROUP BY device_os ORDER BY count(*) DESC, device_os LIMIT 1),
cleaned AS (
  SELECT transaction_id, timestamp,
    lower(regexp_replace(sender_upi_id, '^{WHITESPACE_CLASS_SQL}+|{WHITESPACE_CLASS_SQL}+$', '', 'g'))
      AS sender_upi_id,
    lower(regexp_replace(receiver_upi_id, '^{WHITESPACE_CLASS_SQL}+|{WHITESPACE_CLASS_SQL}+$', '', 'g'))
      AS receiver_upi_id,
    sender_bank, receiver_bank, amount, transaction_type,
    CASE WHEN merchant_category IS NULL AND transaction_type IS DISTINCT FROM 'P2P' THEN 'Unknown'
         ELSE merchant_category END AS merchant_category,
    status, coalesce(device_os, (SELECT m FROM device_mode)) AS device_os,
    regexp_replace(coalesce(city, 'Unknown'), '^{WHITESPACE_CLASS_SQL}+|{WHITESPACE_CLASS_SQL}+$', '', 'g')
      AS city,
    CAST(coalesce(is_fraud, 0) AS INTEGER) AS is_fraud, fraud_type
  FROM kept)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEANED_CTE_SQL}\nSELECT * FROM cleaned"

QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    ["SELECT 'rows' AS metric, NULL AS column_name, CAST(count(*) AS DOUBLE) AS value FROM payments",
     "SELECT 'duplicate_ids', NULL, CAST(count(*) - count(DISTINCT transaction_id) AS DOUBLE) FROM payments"]
    + [f"SELECT * FROM (SELECT 'null_count', '{c}', CAST(count_if({c} IS NULL) AS DOUBLE) AS v FROM payments)"
       f" WHERE v > 0" for c in RAW_COLUMNS]
    + [f"SELECT * FROM (SELECT 'null_pct', '{c}', "
       f"sign(x) * floor(abs(x) * 100 + 0.5) / 100 AS v FROM (SELECT 100.0 * count_if({c} IS NULL) / count(*)"
       f" AS x, count_if({c} IS NULL) AS k FROM payments) WHERE k > 0)" for c in RAW_COLUMNS]
    + ["SELECT 'negative_amounts', NULL, CAST(count_if(amount < 0) AS DOUBLE) FROM payments",
       "SELECT 'zero_amounts', NULL, CAST(count_if(amount = 0) AS DOUBLE) FROM payments",
       "SELECT 'amount_min', NULL, min(amount) FROM payments",
       "SELECT 'amount_max', NULL, max(amount) FROM payments"])
