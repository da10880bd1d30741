"""Runnable jobs: each takes a session and a tables folder and returns a DataFrame.

These compose the operators into the flows a data team runs: ingest, register
and query, prepare, detect, report, index, study and score.  Stage and result
tables that a job must leave behind are written under the session workspace
(see :mod:`paysift.session`), never to a machine-local folder.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paysift import schemas
from paysift.operators import (causal, cleaning, date_ranges, detect, features, forest, fraud_model, history, hotspots,
                               investigate, named_queries, reports, scoring, similarity, stats, synth)
from paysift.plans import stages
from paysift.session import workspace
from paysift.sources import feed, store
from paysift.sources.tables import read_table

# ---------------------------------------------------------------- helpers


def _out(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace(spark), "tables", *parts])


def _write(df: DataFrame, spark: SparkSession, *parts: str) -> DataFrame:
    """Write a result table as a new version and return it read back."""
    path = store.write_version(df, _out(spark, *parts))
    return spark.read.parquet(path)


def flag_transactions(processed: DataFrame, steps: store.Stages | None = None) -> DataFrame:
    """Processed rows plus every detector's flags (z-score, forest, rules, vote).

    The scored rows are stored in `steps`; whoever gives it may drop them once the result is written.
    """
    steps = steps or store.Stages(processed.sparkSession, "flags")
    d = processed.transform(detect.zscore_flags).transform(detect.rule_flags)
    d = forest.isolation_forest_flags(d, scored_sink=lambda s: steps.write(s, "scored"))
    return d.transform(detect.ensemble_vote)


def _flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.flagged(spark, tables_dir)


def _index(processed: DataFrame) -> similarity.FraudIndex:
    idx = similarity.build_fraud_index(processed)
    if idx.fitted:
        idx.vectors = stages.materialize(idx.vectors, "fraud_index")
    return idx


def _index_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the index versions of these input files stand."""
    key = store.files_signature(spark, [stages.table_path(tables_dir, "payments")])
    return _out(spark, "fraud_index", f"{key}-{stages.code_fingerprint()}")


def _store_index(rows: DataFrame, base: str) -> str:
    """Fit the index on these rows and store it as a new version; its marker, written last, makes it current."""
    spark = rows.sparkSession
    idx = similarity.build_fraud_index(rows)
    folder = store.next_version_path(spark, base)
    if idx.fitted:
        similarity.save_index(idx, folder)
    store.mark_complete(spark, folder)
    return folder


def stored_index(spark: SparkSession, tables_dir: str) -> similarity.FraudIndex:
    """The latest complete index of these input files, built first if there is none."""
    base = _index_folder(spark, tables_dir)
    folder = store.latest_version_path(spark, base) or _store_index(stages.processed(spark, tables_dir), base)
    return similarity.load_index(spark, folder)


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel of the study, stored once for all its jobs with the columns that they read."""
    return stages.shared_stage(spark, "causal_panel", tables_dir,
                               lambda: causal.causal_panel(stages.processed(spark, tables_dir)).select(*causal.PANEL_COLUMNS))


# ---------------------------------------------------------------- ingestion and registration

def ingest_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse CSV drop lines into typed raw rows; write the raw stage and the quarantine."""
    lines = read_table(spark, tables_dir, "payment_feed_lines")
    classified = feed.classify_feed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = feed.parse_feed_lines(lines, classified)
        _write(bad, spark, "feed_quarantine")
        _write(feed.feed_line_counts(lines, classified), spark, "feed_line_counts")
        return _write(good, spark, "feed_raw").select(*feed.GOOD_COLUMNS)
    finally:
        classified.unpersist()


def merge_feed_into_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert parsed feed rows into the payment history, keeping each ID's earliest version."""
    payments = read_table(spark, tables_dir, "payments").select(*schemas.RAW_COLUMNS)
    good, _ = feed.parse_feed_lines(read_table(spark, tables_dir, "payment_feed_lines"))
    parsed = stages.materialize(good.select(*schemas.RAW_COLUMNS), "feed_rows")
    merged = cleaning.dedup_transactions(payments.unionByName(parsed))
    return _write(merged, spark, "payments_merged")


def register_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or replace the catalog table `transactions`, partitioned by month."""
    raw = read_table(spark, tables_dir, "payments")
    path = _out(spark, "transactions")
    (raw.withColumn("month", F.date_format("timestamp", "yyyy-MM"))
     .write.mode("overwrite").partitionBy("month").option("path", path).saveAsTable("transactions"))
    return (spark.table("transactions").groupBy("month").agg(F.count("*").alias("row_count"))
            .orderBy("month"))


def run_named_queries(spark: SparkSession, tables_dir: str, register: bool = True) -> DataFrame:
    """Run the twelve named queries over the registered raw table; a failure skips one query."""
    if register:
        register_payments(spark, tables_dir)
    raw = spark.table("transactions").select(*schemas.RAW_COLUMNS)

    def run(item):
        name, q = item
        try:
            # every column is computed, so an error in any of them counts
            seen = Observation()
            q(raw).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
            return name, "ok", seen.get["n"]
        except Exception:  # a failing query is reported and the rest still run
            return name, "failed", None

    # independent small jobs: submitted together so their tasks share the cluster
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(run, named_queries.NAMED_QUERIES.items()))
    return spark.createDataFrame(rows, "query_name string, status string, row_count bigint")


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Ad-hoc Spark SQL, typically over the `transactions` table made by register_payments."""
    return spark.sql(query)


def _named(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return named_queries.NAMED_QUERIES[name](read_table(spark, tables_dir, "payments"))
    job.__name__ = name
    job.__doc__ = named_queries.NAMED_QUERIES[name].__doc__
    return job


daily_volume = _named("daily_volume")
top_senders = _named("top_senders")
hourly_pattern = _named("hourly_pattern")
bank_failure_rates = _named("bank_failure_rates")
below_threshold = _named("below_threshold")
fraud_by_type = _named("fraud_by_type")
city_fraud_rate = _named("city_fraud_rate")
weekend_vs_weekday = _named("weekend_vs_weekday")
monthly_growth = _named("monthly_growth")
txn_type_fraud = _named("txn_type_fraud")
device_analysis = _named("device_analysis")
high_value_transactions = _named("high_value_transactions")


# ---------------------------------------------------------------- cleaning and features

def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quality_profile(read_table(spark, tables_dir, "payments"))


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_transactions(read_table(spark, tables_dir, "payments"))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows; the drop counts of deduplication and the amount filter are written beside them."""
    raw = read_table(spark, tables_dir, "payments")
    _write(cleaning.cleaning_report(raw), spark, "cleaning_report")
    return cleaning.clean_transactions(raw)


def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the raw rows, clean them, add the fifteen features and write the processed stage."""
    raw = read_table(spark, tables_dir, "payments")
    profile = _write(cleaning.quality_profile(raw), spark, "quality_profile")
    processed = stages.processed(spark, tables_dir)  # the stored processed stage
    counts = {r.metric: r.value for r in profile.where(F.col("metric").isin("rows", "duplicate_ids")).collect()}
    rows = int(counts["rows"])
    _write(cleaning.cleaning_report_from_counts(spark, rows, rows - int(counts["duplicate_ids"]),
                                                processed.count()), spark, "cleaning_report")
    return processed


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (features.calendar_features(stages.cleaned(spark, tables_dir))
            .select("transaction_id", "hour", "day_of_week", "day_name", "month", "date", "is_weekend",
                    "is_night"))


def amount_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.amount_features(stages.cleaned(spark, tables_dir)).select(
        "transaction_id", "amount_log", "first_digit")


def time_since_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.time_since_last(stages.cleaned(spark, tables_dir))


def hourly_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.hourly_velocity(stages.cleaned(spark, tables_dir))


def sender_amount_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.sender_amount_profile(stages.cleaned(spark, tables_dir))


def amount_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.processed(spark, tables_dir).select("transaction_id", "amount_zscore")


def high_value_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.high_value_flag(stages.cleaned(spark, tables_dir)).select("transaction_id", "is_high_value")


def high_value_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 95th percentile (rank error at most n / 10,000) and the exact row count."""
    c = stages.cleaned(spark, tables_dir)
    return c.agg(F.percentile_approx("amount", 0.95, 10000).alias("p95_amount"), F.count("*").alias("n_rows"))


def distinct_accounts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts of cleaned addresses (1% relative standard deviation)."""
    c = stages.cleaned(spark, tables_dir)
    return c.agg(F.approx_count_distinct("sender_upi_id", 0.01).alias("approx_senders"),
                 F.approx_count_distinct("receiver_upi_id", 0.01).alias("approx_receivers"),
                 F.count("*").alias("n_rows"))


# ---------------------------------------------------------------- dashboard and workbook tables

def _over_processed(fn, name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(stages.processed(spark, tables_dir))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


executive_summary = _over_processed(reports.executive_summary, "executive_summary")
fraud_listing = _over_processed(reports.fraud_listing, "fraud_listing")
bank_performance = _over_processed(reports.bank_performance, "bank_performance")
overview_kpis = _over_processed(reports.overview_kpis, "overview_kpis")
daily_trend = _over_processed(reports.daily_trend, "daily_trend")
transaction_mix = _over_processed(reports.transaction_mix, "transaction_mix")
weekday_hour_heatmap = _over_processed(reports.weekday_hour_heatmap, "weekday_hour_heatmap")
fraud_pattern_counts = _over_processed(reports.fraud_pattern_counts, "fraud_pattern_counts")
hourly_fraud_rate = _over_processed(reports.hourly_fraud_rate, "hourly_fraud_rate")
top_suspicious_accounts = _over_processed(reports.top_suspicious_accounts, "top_suspicious_accounts")
bank_market_share = _over_processed(reports.bank_market_share, "bank_market_share")
bank_fraud_rate = _over_processed(reports.bank_fraud_rate, "bank_fraud_rate")
city_summary = _over_processed(reports.city_summary, "city_summary")
amount_percentile_rank = _over_processed(reports.amount_percentile_rank, "amount_percentile_rank")
amount_histogram = _over_processed(reports.amount_histogram, "amount_histogram")
slice_summary = _over_processed(reports.slice_summary, "slice_summary")
facet_values = _over_processed(reports.facet_values, "facet_values")
search_transactions = _over_processed(reports.search_transactions, "search_transactions")
risk_scorecard = _over_processed(detect.risk_scorecard, "risk_scorecard")
benford_distribution = _over_processed(stats.benford_distribution, "benford_distribution")
benford_test = _over_processed(stats.benford_test, "benford_test")
benford_by_sender = _over_processed(stats.benford_by_sender, "benford_by_sender")
benford_by_label = _over_processed(stats.benford_by_label, "benford_by_label")
mann_whitney = _over_processed(stats.mann_whitney, "mann_whitney")
chi2_night = _over_processed(stats.chi2_night, "chi2_night")
chi2_transaction_type = _over_processed(stats.chi2_transaction_type, "chi2_transaction_type")
hypothesis_suite = _over_processed(stats.hypothesis_suite, "hypothesis_suite")
sender_risk_score = _over_processed(causal.sender_risk_score, "sender_risk_score")
fraud_hotspots = _over_processed(hotspots.fraud_hotspots, "fraud_hotspots")


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the raw table, also written as a JSON document."""
    s = reports.dataset_summary(read_table(spark, tables_dir, "payments"))
    store.write_json_record(s, _out(spark, "dataset_summary_json"))
    return s


def lookup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows for every transaction ID that appears in the raw table."""
    ids = read_table(spark, tables_dir, "payments").select("transaction_id")
    return reports.lookup_transactions(stages.processed(spark, tables_dir), ids)


def market_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_monthly_series(read_table(spark, tables_dir, "market_monthly"))


def market_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_kpis(read_table(spark, tables_dir, "market_monthly"))


def annual_fraud_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annual_fraud_series(read_table(spark, tables_dir, "annual_fraud"),
                                       stages.processed(spark, tables_dir))


# ---------------------------------------------------------------- detection

def zscore_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.zscore_flags(stages.processed(spark, tables_dir)).select("transaction_id", "zscore_flag")


def rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.rule_flags(stages.processed(spark, tables_dir)).select(
        "transaction_id", "rule_flag", "rules_triggered")


def isolation_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted forest's node table (200 trees on six behavioural features)."""
    f = forest.isolation_forest_fit(stages.processed(spark, tables_dir))
    if f is None:
        return spark.createDataFrame([], forest.NODE_SCHEMA + ", features string")
    return _write(f, spark, "isolation_forest")


def isolation_forest_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = forest.isolation_forest_flags(stages.processed(spark, tables_dir),
                                      scored_sink=lambda s: stages.materialize(s, "scored"))
    return d.select("transaction_id", "isolation_score", "isolation_flag")


def ensemble_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flagged(spark, tables_dir).select("transaction_id", "detection_count", "ensemble_flag")


def compare_detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.compare_detectors(_flagged(spark, tables_dir))


def fraud_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fraud_kpis(_flagged(spark, tables_dir))


def detect_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag processed rows with every detector; write the flagged table, the detector
    comparison and the hypothesis tests.  The processed rows are computed once."""
    flagged = stages.flagged(spark, tables_dir)  # the stored flagged stage
    _write(detect.compare_detectors(flagged), spark, "method_comparison")
    _write(stats.hypothesis_suite(flagged), spark, "hypothesis_tests")
    return flagged.select("transaction_id", "zscore_flag", "isolation_score", "isolation_flag", "rule_flag",
                          "rules_triggered", "detection_count", "ensemble_flag")


def executive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the workbook tables (summary, top fraud, banks, detectors, tests); list them with row counts."""
    flagged = _flagged(spark, tables_dir)
    sheets = {
        "executive_summary": reports.executive_summary(flagged),
        "fraud_listing": reports.fraud_listing(flagged),
        "bank_performance": reports.bank_performance(flagged),
        "method_comparison": detect.compare_detectors(flagged),
        "hypothesis_tests": stats.hypothesis_suite(flagged),
    }
    rows = []
    for name, df in sheets.items():
        written = _write(df, spark, "executive_report", name)
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "sheet string, row_count bigint")


# ---------------------------------------------------------------- similarity

def build_fraud_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store the similarity index; returns its vector table."""
    idx = similarity.load_index(spark, _store_index(stages.processed(spark, tables_dir), _index_folder(spark, tables_dir)))
    if idx.fitted:
        return idx.vectors
    return spark.createDataFrame([], "transaction_id string, vector array<double>, amount double, "
                                     "fraud_type string, city string, bank string, "
                                     "timestamp timestamp_ntz, transaction_type string")


def refresh_fraud_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the index from the latest flagged rows as a new version and count its frauds.

    Searches and scoring read the previous version until the new one is complete.
    """
    idx = similarity.load_index(spark, _store_index(_flagged(spark, tables_dir), _index_folder(spark, tables_dir)))
    return spark.createDataFrame([(idx.vectors.count() if idx.fitted else 0,)], "indexed_frauds bigint")


def similarity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every processed row by closeness to its five nearest frauds; rewrite the flagged table."""
    processed = stages.processed(spark, tables_dir)
    idx = stored_index(spark, tables_dir)
    flags = stages.materialize(similarity.similarity_flags(processed, idx), "similarity")
    _write(_flagged(spark, tables_dir).join(flags, "transaction_id", "left"), spark, "flagged_with_similarity")
    return flags


def similar_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar known frauds of every raw transaction ID that survives cleaning."""
    processed = stages.processed(spark, tables_dir)
    ids = read_table(spark, tables_dir, "payments").select("transaction_id")
    return similarity.similar_by_id(processed, stored_index(spark, tables_dir), ids, k=5)


def find_missed_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten unlabelled payments most like each known fraud, as candidates for a second look."""
    return similarity.find_missed_fraud(stages.processed(spark, tables_dir), stored_index(spark, tables_dir))


def knn_probe_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.knn_probe_vectors(read_table(spark, tables_dir, "probe_vectors"), stored_index(spark, tables_dir))


# ---------------------------------------------------------------- causal study

def causal_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _panel(spark, tables_dir).select("transaction_id", "post_treatment", "city_tier", "has_2fa",
                                            "treatment", "user_risk_score", "avg_txn_frequency", "month_num")


def stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causal.stratified_sample(stages.processed(spark, tables_dir)).select(
        "transaction_id", "is_fraud", "amount", "timestamp")


def did_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causal.did_estimate(_panel(spark, tables_dir))


def parallel_trends_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causal.parallel_trends_test(_panel(spark, tables_dir))


def pretrend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causal.pretrend_series(_panel(spark, tables_dir))


def placebo_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causal.placebo_test(_panel(spark, tables_dir))


def sensitivity_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return causal.sensitivity_analysis(_panel(spark, tables_dir))


def subset_did(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2FA effect on the whole processed table (no filters)."""
    return causal.subset_did(stages.processed(spark, tables_dir))


def causal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-record study summary, written as JSON and read back."""
    s = causal.causal_summary(_panel(spark, tables_dir))
    path = _out(spark, "causal_summary_json")
    store.write_json_record(s, path)
    return store.read_json_record(spark, path, causal.SUMMARY_SCHEMA)


# ---------------------------------------------------------------- scoring

def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.validate_requests(read_table(spark, tables_dir, "score_requests"))


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_batch(read_table(spark, tables_dir, "score_requests"), stored_index(spark, tables_dir))


def request_similar_frauds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three known frauds most like each valid request, as evidence behind its score."""
    return scoring.similar_frauds(read_table(spark, tables_dir, "score_requests"), stored_index(spark, tables_dir))


def enrich_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history features that the callers of scoring requests left out."""
    return history.enrich_requests(read_table(spark, tables_dir, "score_requests"), stages.cleaned(spark, tables_dir))


# ---------------------------------------------------------------- investigation

def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of accounts tied together by fraudulent person-to-person payments."""
    return investigate.fraud_rings(stages.processed(spark, tables_dir), stages.materialize)


def lookalike_payees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payee addresses one character apart, and payments that may have gone to the wrong one."""
    return investigate.lookalike_payees(stages.cleaned(spark, tables_dir))


def concurrent_city_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that were active in two cities at the same time."""
    return investigate.concurrent_city_activity(stages.cleaned(spark, tables_dir))


def feed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious payments among the newly dropped ones, judged against the merged history.

    Writes the quarantine, the merged history and the alerts.
    """
    good = ingest_feed_files(spark, tables_dir).select("transaction_id").distinct()
    known = read_table(spark, tables_dir, "payments").select("transaction_id")
    merged = cleaning.clean_transactions(merge_feed_into_payments(spark, tables_dir))
    new = stages.materialize(good.join(known, "transaction_id", "left_anti"), "new_payments")
    return _write(investigate.new_payment_alerts(stages.materialize(merged, "merged_clean"), new), spark, "feed_alerts")


def control_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five fraud controls would have stopped among past payments."""
    return investigate.control_backtest(stages.processed(spark, tables_dir))


# ---------------------------------------------------------------- labelled data

def synth_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many synthetic payments as the payment table holds, from a spec fitted to it, with
    the six labelled fraud patterns added."""
    spec = synth.spec_from_payments(read_table(spark, tables_dir, "payments"))
    # the patterns are picked in many passes over the payments, which are generated once
    return synth.inject_fraud_patterns(stages.materialize(synth.synth_transactions(spark, spec), "synthetic_payments"))


def synth_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50,000 users and 8,000 merchants with the banks and cities of the real senders."""
    return synth.accounts_like(stages.cleaned(spark, tables_dir))


def capped_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform sample of exactly 100,000 processed payments (all of them if there are fewer)."""
    return causal.capped_sample(stages.processed(spark, tables_dir))


def inject_fraud_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = synth.inject_fraud_patterns(stages.cleaned(spark, tables_dir))
    return out.select("transaction_id", "timestamp", "sender_upi_id", "amount", "is_fraud", "fraud_type")


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = synth.inject_nulls(stages.cleaned(spark, tables_dir))
    return out.select("transaction_id", "merchant_category", "device_os", "city")


# ---------------------------------------------------------------- the whole batch flow

def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register, query, prepare, detect, report, index and estimate; list every table written.

    A failure of the similarity or causal step is recorded and does not stop the run.
    """
    started = dt.datetime.now()
    written: list[tuple] = []
    mark = {}

    def record(step: str, name: str, df: DataFrame | None, status: str = "ok") -> None:
        n = df.count() if df is not None else None
        now = dt.datetime.now()
        written.append((step, name, n, status, (now - mark.get(step, mark.get("", started))).total_seconds()))
        mark[step] = now
        if step in ("register", "query", "generate", "prepare", "detect"):
            mark[""] = now

    raw = read_table(spark, tables_dir, "payments")
    record("register", "transactions", register_payments(spark, tables_dir))
    record("query", "named_queries", run_named_queries(spark, tables_dir, register=False))
    record("generate", "dataset_summary", dataset_summary(spark, tables_dir))
    _write(cleaning.quality_profile(raw), spark, "run", "quality_profile")
    processed = _write(stages.processed_plan(raw), spark, "run", "processed")
    record("prepare", "processed", processed)
    steps = store.Stages(spark, "flow")
    flagged = _write(flag_transactions(processed, steps), spark, "run", "flagged")
    steps.drop("scored")
    record("detect", "flagged", flagged)
    record("detect", "method_comparison", _write(detect.compare_detectors(flagged), spark, "run", "comparison"))
    record("detect", "hypothesis_tests", _write(stats.hypothesis_suite(flagged), spark, "run", "tests"))

    def report_step() -> None:
        for name, fn in [("executive_summary", reports.executive_summary),
                         ("fraud_listing", reports.fraud_listing), ("bank_performance", reports.bank_performance)]:
            record("report", name, _write(fn(flagged), spark, "run", name))
        record("report", "market_monthly_series", _write(reports.market_monthly_series(
            read_table(spark, tables_dir, "market_monthly")), spark, "run", "market_monthly_series"))
        record("report", "annual_fraud_series", _write(reports.annual_fraud_series(
            read_table(spark, tables_dir, "annual_fraud"), flagged), spark, "run", "annual_fraud_series"))

    def index_step() -> None:
        try:
            idx = _index(flagged)
            if idx.fitted:
                folder = store.next_version_path(spark, _out(spark, "run", "fraud_index"))
                similarity.save_index(idx, folder)
                store.mark_complete(spark, folder)
            sim_flags = similarity.similarity_flags(flagged, idx)
            record("index", "flagged_with_similarity",
                   _write(flagged.join(sim_flags, "transaction_id", "left"), spark, "run", "flagged_similarity"))
        except Exception as e:  # reported, and the run goes on
            record("index", f"failed: {type(e).__name__}", None, "failed")

    def estimate_step() -> None:
        try:
            panel = steps.write(causal.causal_panel(flagged).select(*causal.PANEL_COLUMNS), "causal_panel")
            summary = causal.causal_summary(panel)
            store.write_json_record(summary, _out(spark, "run", "causal_summary_json"))
            record("estimate", "causal_summary", summary)
            steps.drop("causal_panel")
        except Exception as e:  # reported, and the run goes on
            record("estimate", f"failed: {type(e).__name__}", None, "failed")

    # the three branches only read the flagged table, so they run side by side
    with ThreadPoolExecutor(max_workers=3) as pool:
        for f in [pool.submit(report_step), pool.submit(index_step), pool.submit(estimate_step)]:
            f.result()
    return spark.createDataFrame(written, "step string, table_name string, row_count bigint, status string, "
                                          "step_seconds double")


# ---------------------------------------------------------------- further jobs

def contingency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of transaction type against the fraud label, every pair of levels present (0 where empty)."""
    t = stats.contingency_table(stages.processed(spark, tables_dir), "transaction_type", "is_fraud")
    return t.select(F.col("r").alias("transaction_type"), F.col("c").alias("is_fraud"),
                    F.col("o").cast("long").alias("count")).orderBy("transaction_type", "is_fraud")


def index_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fraud index as Parquet tables, load it back and compare everything."""
    idx = _index(stages.processed(spark, tables_dir))
    schema = ("stored_vectors bigint, loaded_vectors bigint, mismatched_vectors bigint, "
              "scaler_equal boolean, dictionaries_equal boolean")
    if not idx.fitted:
        loaded = similarity.load_index(spark, _out(spark, "missing_index"))
        return spark.createDataFrame([(0, 0, 0, not loaded.fitted, not loaded.fitted)], schema)
    folder = store.next_version_path(spark, _out(spark, "index_roundtrip"))
    similarity.save_index(idx, folder)
    store.mark_complete(spark, folder)
    back = similarity.load_index(spark, folder)
    a = idx.vectors.select("transaction_id", F.col("vector").alias("a"))
    b = back.vectors.select("transaction_id", F.col("vector").alias("b"))
    cmp = a.join(b, "transaction_id", "full_outer").agg(
        F.count("a").alias("stored"), F.count("b").alias("loaded"),
        F.count_if(F.col("a").isNull() | F.col("b").isNull() | (F.col("a") != F.col("b"))).alias("bad")).first()
    return spark.createDataFrame([(cmp.stored, cmp.loaded, cmp.bad,
                                   back.means == idx.means and back.stds == idx.stds,
                                   back.city_codes == idx.city_codes and back.type_codes == idx.type_codes)], schema)


def date_range_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity in the 1, 7, 30 and 90 days up to each date, from the stored daily summaries alone."""
    days = stages.shared_stage(spark, "daily_summaries", tables_dir,
                               lambda: date_ranges.daily_summaries(stages.cleaned(spark, tables_dir)))
    return date_ranges.range_figures(days, date_ranges.trailing_ranges(days))


def train_fraud_model(spark: SparkSession, tables_dir: str, cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Fit the fraud model on all payments before the cut-off, store it, and score all later ones with the stored model."""
    rows = stages.processed(spark, tables_dir)
    later = F.col("timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
    model = fraud_model.train_fraud_model(rows.where(~later))
    if model is not None:
        folder = store.next_version_path(spark, _out(spark, "fraud_model"))
        model.save(folder)
        store.mark_complete(spark, folder)
        model = fraud_model.RandomForestClassificationModel.load(folder)
    return fraud_model.fraud_scores(model, rows.where(later))
